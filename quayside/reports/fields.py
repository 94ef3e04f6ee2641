"""Reports on issue feed fields: inferred types, type conflicts and fill rates.

`fetches` is a deduplicated feed with one row per `fetch_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    get_json_object,
    lit,
    map_filter,
    map_keys,
    sort_array,
)

from quayside.functions.json_values import (
    is_non_empty,
    members_at,
    present_kind,
    string_at,
)
from quayside.functions.json_walk import count_path_kinds
from quayside.functions.times import TRACKER_OFFSET, tracker_time_pattern
from quayside.operators.columns import with_columns_computed_once
from quayside.operators.members import with_fields_map
from quayside.operators.records import parse_json_payloads, get_latest_versions
from quayside.scratch import materialize
from quayside.session import collect_metadata


def infer_path_types(fetches: DataFrame, offset: str = TRACKER_OFFSET) -> DataFrame:
    """Return the observed value types and inferred column type per issue type and nested path under `fields`."""
    type_name = string_at(col("record"), "$.fields.issuetype.name")
    records = with_columns_computed_once(
        parse_json_payloads(fetches), type_name=type_name
    ).filter("type_name IS NOT NULL")
    column_type_sql = """CASE WHEN kinds = 'bigint,double' THEN 'double'
                          WHEN contains(kinds, ',') THEN 'string' ELSE kinds END"""
    return (
        count_path_kinds(
            records,
            "type_name",
            get_json_object("payload", "$.fields"),
            tracker_time_pattern(offset),
        )
        .groupBy("type_name", "path")
        .agg(
            F.sum("n").alias("n_values"),
            array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
        )
        .withColumn("column_type", expr(column_type_sql))
    )


def find_type_conflicts(fetches: DataFrame, fields: DataFrame) -> DataFrame:
    """Return fields with multiple JSON types within a project, with each type's record count and time range."""
    field_values = with_fields_map(fetches).select(
        "project_key", "fetched_at", explode("fields").alias("field_id", "value")
    )
    type_stats = (
        with_columns_computed_once(field_values, kind=present_kind(col("value")))
        .filter("kind IS NOT NULL")
        .groupBy("project_key", "field_id", "kind")
        .agg(
            count("*").alias("n_records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    # Each window partition has one row per JSON type, so at most five rows.
    return (
        type_stats.withColumn(
            "n_kinds", count("*").over(Window.partitionBy("project_key", "field_id"))
        )
        .filter("n_kinds > 1")
        .join(
            fields.selectExpr("id AS field_id", "name AS display_name"),
            "field_id",
            "left",
        )
        .select(
            "project_key",
            "field_id",
            "kind",
            "display_name",
            "n_records",
            "first_seen",
            "last_seen",
        )
    )


def compute_fill_rates(feed: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute each dictionary field's fill rate across a project's current issues, including unused fields."""
    fields_map = members_at(col("record"), "$.fields")
    issues = get_latest_versions(
        feed,
        filled=map_keys(map_filter(fields_map, lambda _, value: is_non_empty(value))),
    )
    # Also count each issue under a null field_id to get the project total in the same pass.
    filled_fields = issues.selectExpr(
        "project_key", "explode(array_append(filled, string(NULL))) AS field_id"
    )
    counts = materialize(
        filled_fields.groupBy("project_key", "field_id").agg(
            count("*").alias("n_filled")
        )
    )

    field_ids = [
        field.id
        for field in collect_metadata(fields.select("id"), "fields in the dictionary")
    ]
    field_id_col = explode(lit(field_ids).cast("array<string>")).alias("field_id")
    return (
        counts.filter("field_id IS NULL")
        .select("project_key", col("n_filled").alias("n_issues"), field_id_col)
        .join(counts, ["project_key", "field_id"], "left")
        .fillna(0, ["n_filled"])
        .withColumn("fill_rate", col("n_filled") / col("n_issues"))
    )
