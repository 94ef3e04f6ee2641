"""Flatten issue records to one row per field, which needs no schema. See `shaping` for one column per field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    when,
)

from quayside.functions.json_values import array_length_at, members_at, value_at
from quayside.functions.json_walk import list_text
from quayside.functions.names import spark_identifier
from quayside.operators.columns import with_columns_computed_once
from quayside.operators.dictionaries import column_names
from quayside.operators.keyed import join_lookup
from quayside.operators.records import parse_json_payloads, deduplicate_fetches
from quayside.session import create_local_df


def with_fields_map(feed_df: DataFrame) -> DataFrame:
    """Add `fields` as a map of variants, dropping records where it is not a JSON object."""
    records_df = with_columns_computed_once(
        parse_json_payloads(feed_df), fields=members_at(col("record"), "$.fields")
    )
    return records_df.filter("fields IS NOT NULL")


def flatten_envelope(feed_df: DataFrame) -> DataFrame:
    """Add a `flat` map containing `jira` (the issue key), `id`, every entry of `fields`, and `changelog`.

    Fields named jira or id override the envelope values; for changelog, the envelope takes precedence.
    """

    def build_envelope_map(**paths: str) -> Column:
        values = [
            coalesce(value_at(col("record"), path), expr("parse_json('null')"))
            for path in paths.values()
        ]
        return map_from_arrays(lit(list(paths)), array(*values))

    flat_map = map_concat(
        map_filter(
            build_envelope_map(jira="$.key", id="$.id"),
            lambda name, _: ~map_contains_key("fields", name),
        ),
        map_filter("fields", lambda name, _: name != "changelog"),
        build_envelope_map(changelog="$.changelog"),
    )
    return with_fields_map(feed_df).withColumn("flat", flat_map).drop("fields")


def _column_name_candidates(fields_df: DataFrame) -> DataFrame:
    """Return each `field_id` with its `column_name` and all field ids that map to that name (`rivals`)."""
    name_mapping = column_names(fields_df)
    # A field missing from the dictionary keeps its original name, which may collide with a mapped column name.
    name_mapping = {name: name for name in name_mapping.values()} | name_mapping
    field_ids_by_column = defaultdict(list)
    for field_id, name in name_mapping.items():
        field_ids_by_column[name].append(field_id)
    rows = [
        (field_id, name, field_ids_by_column[name])
        for field_id, name in name_mapping.items()
    ]
    return create_local_df(
        fields_df.sparkSession,
        rows,
        "field_id string, column_name string, rivals array<string>",
    )


def resolve_field_columns(
    fetches_df: DataFrame, fields_df: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Return one row per fetch and `column_name`, with the source `field_id` and its variant `value`.

    Fields take their cleaned names from the dictionary `fields_df`; unmapped fields keep their own.
    On a name collision, the field that appears last in the payload is kept. Collisions are resolved
    per record, without a shuffle. `exclude` is matched against the names after renaming.
    """
    # Variants sort object keys, whereas from_json preserves the payload order.
    ordered_fields = from_json("payload", "fields map<string,variant>")["fields"]
    is_overridden = "rivals IS NOT NULL AND arrays_overlap(slice(field_ids, place + 2, array_size(field_ids)), rivals)"
    exploded_df = (
        with_columns_computed_once(
            parse_json_payloads(fetches_df), fields=ordered_fields
        )
        .selectExpr("fetch_id", "fields", "map_keys(fields) AS field_ids")
        .selectExpr(
            "fetch_id", "field_ids", "posexplode(fields) AS (place, field_id, value)"
        )
    )
    return (
        join_lookup(exploded_df, _column_name_candidates(fields_df), ["field_id"])
        .filter(f"NOT ({is_overridden})")
        .selectExpr(
            "fetch_id",
            "coalesce(column_name, field_id) AS column_name",
            "field_id",
            "value",
        )
        .filter(~col("column_name").isin(list(exclude)))
    )


def lists_as_text(feed_df: DataFrame, field_ids: Sequence[str]) -> DataFrame:
    """Return (`fetch_id`, `field_id`, `joined`) for each of `field_ids` that holds an array. See `list_text`."""
    array_checks = [
        isnotnull(array_length_at(col("record"), f"$.fields['{name}']"))
        for name in field_ids
    ]
    # Variants reformat numbers and sort object keys, so extract the array text from the raw payload.
    fields_ddl = ", ".join(f"{spark_identifier(name)} string" for name in field_ids)
    raw_fields = from_json("payload", f"fields struct<{fields_ddl}>")["fields"]
    records_df = with_columns_computed_once(
        parse_json_payloads(feed_df), texts=raw_fields
    )
    raw_arrays = array(
        *(
            when(is_array, col("texts")[name])
            for name, is_array in zip(field_ids, array_checks)
        )
    )
    return (
        deduplicate_fetches(records_df.select("fetch_id", raw_arrays.alias("lists")))
        .select(
            "fetch_id",
            explode(map_from_arrays(lit(list(field_ids)), "lists")).alias(
                "field_id", "text"
            ),
        )
        .filter("text IS NOT NULL")
        .select("fetch_id", "field_id", list_text(col("text")).alias("joined"))
    )
