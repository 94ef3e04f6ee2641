"""Snapshot diffs and referential integrity checks for replicated tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.comparison import to_comparable
from quayside.functions.names import column
from quayside.operators.schemas import (
    conform_to_schema,
    fields_by_name,
    merge_types,
    union_by_name,
)


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserted, deleted and updated keys, with the `changed_columns` of each update.

    Columns present in both snapshots are compared exactly, except that the order of map entries
    is ignored.
    """
    common_names = (
        fields_by_name(old_df.schema).keys() & fields_by_name(new_df.schema).keys()
    )
    schema = StructType(
        [
            field
            for field in merge_types(old_df.schema, new_df.schema)
            if field.name.lower() in common_names
        ]
    )
    value_fields = sorted(
        (field for field in schema if field.name not in keys),
        key=lambda field: field.name,
    )

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        values = (
            to_comparable(column(field.name), field.dataType).alias(field.name)
            for field in value_fields
        )
        return conform_to_schema(df, schema).select(
            *map(column, keys), struct(*values).alias(struct_name)
        )

    before, after = col("_before"), col("_after")
    changed_names = (
        when(~equal_null(before[field.name], after[field.name]), field.name)
        for field in value_fields
    )
    change_kind = (
        when(isnull(before), "inserted")
        .when(isnull(after), "deleted")
        .otherwise("updated")
    )
    return (
        pack_values(old_df, "_before")
        .join(pack_values(new_df, "_after"), list(keys), "full")
        .select(
            *map(column, keys),
            change_kind.alias("change_kind"),
            when(change_kind == "updated", concat_ws(",", *changed_names)).alias(
                "changed_columns"
            ),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def find_orphaned_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    foreign_keys: Iterable[ForeignKey],
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count and lowest primary key."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        # Aggregate to one row per value before the join to avoid skew from hot keys.
        reference_counts = (
            tables[fk.table]
            .groupBy(column(fk.column).alias("missing_id"))
            .agg(
                count("*").alias("n_rows"),
                F.min(column(primary_keys[fk.table])).alias("first_id"),
            )
            .filter("missing_id IS NOT NULL")
        )
        parent_keys = tables[fk.parent].select(
            column(primary_keys[fk.parent]).alias("missing_id")
        )
        labels = lit(fk.table).alias("table_name"), lit(fk.column).alias("column_name")
        return reference_counts.join(parent_keys, "missing_id", "left_anti").select(
            *labels, "*"
        )

    return union_by_name(map(find_orphans, foreign_keys))
