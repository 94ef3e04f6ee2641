"""Pre-replication reports on the catalogs of all source databases.

`tables` has one row per `table_id`. `columns` has one row per column of each source table
(`side = 'source'`) and of its warehouse replica (`side = 'target'`).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower

from quayside.functions.names import clean_name
from quayside.functions.sizes import piece_count_column
from quayside.operators.graphs import topological_levels
from quayside.operators.keyed import with_name_collision_count
from quayside.sources.discovery import select_tables


def _aggregate_by_column_name(columns: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate by table and lowercase column name. Grouping by name first avoids skew from very wide tables."""
    filtered_df = columns.filter("side IN ('source', 'target')")
    return filtered_df.groupBy(
        "table_id", lower("column_name").alias("column_name")
    ).agg(*map(expr, aggregates))


_COUNTS_PER_SIDE = (
    "count_if(side = 'source') AS n_source",
    "count_if(side = 'target') AS n_target",
)


def detect_name_drift(columns: DataFrame) -> DataFrame:
    """List the source columns `added` and `removed` since replication, for each table present on both sides."""
    return (
        _aggregate_by_column_name(columns, *_COUNTS_PER_SIDE)
        .groupBy("table_id")
        .agg(
            expr(
                "sort_array(collect_list(if(n_target = 0, column_name, NULL))) AS added"
            ),
            expr(
                "sort_array(collect_list(if(n_source = 0, column_name, NULL))) AS removed"
            ),
            expr("sum(n_source) > 0 AND sum(n_target) > 0 AS replicated"),
        )
        .filter("replicated")
        .selectExpr(
            "table_id",
            "added",
            "removed",
            "array_size(added) + array_size(removed) > 0 AS drifted",
        )
    )


def detect_type_drift(columns: DataFrame) -> DataFrame:
    """Return columns that match by name but whose type or nullability would make a write fail."""
    first_column_sql = (
        "min_by(struct(data_type, is_nullable), if(side = '{0}', ordinal, NULL)) AS {0}"
    )
    return (
        _aggregate_by_column_name(
            columns,
            first_column_sql.format("source"),
            first_column_sql.format("target"),
        )
        .filter("source IS NOT NULL AND target IS NOT NULL")
        .selectExpr(
            "table_id",
            "column_name",
            "if(startswith(source.data_type, 'decimal'), 'float', source.data_type) AS expected_type",
            "target.data_type AS target_type",
            "expected_type != target_type AS type_changed",
            "source.is_nullable AND NOT target.is_nullable AS needs_relaxing",
        )
        .filter("type_changed OR needs_relaxing")
    )


def plan_overwrites(
    tables: DataFrame,
    columns: DataFrame,
    exclude: Collection[str] = (),
    include: Collection[str] = (),
) -> DataFrame:
    """Return each table's action, cast count and chunk count for the next overwrite run."""
    cast_count_sql = (
        "count_if(side = 'source' AND startswith(data_type, 'decimal')) AS n_casts"
    )
    schema_stats = (
        _aggregate_by_column_name(columns, *_COUNTS_PER_SIDE, cast_count_sql)
        .groupBy("table_id")
        .agg(
            F.sum("n_source").alias("n_columns"),
            F.sum("n_target").alias("n_target"),
            F.sum("n_casts").alias("n_casts"),
            expr("bool_or(n_source = 0 OR n_target = 0) AS drifted"),
        )
    )
    action_sql = """CASE WHEN n_columns = 0 THEN 'unreadable' WHEN n_target = 0 THEN 'create'
                     WHEN drifted THEN 'recreate' ELSE 'overwrite' END AS action"""
    return (
        select_tables(tables, exclude, include)
        .join(schema_stats, "table_id", "left")
        .fillna(0, ["n_columns", "n_casts"])
        .select(
            "table_id",
            "source_name",
            "table_name",
            expr(action_sql),
            "n_columns",
            "n_casts",
            piece_count_column(col("size_bytes")).alias("n_pieces"),
        )
    )


def sanitize_column_names(columns: DataFrame) -> DataFrame:
    """Return the sanitized warehouse name of each source column and flag collisions within a table."""
    sanitized_df = columns.filter("side = 'source'").select(
        "table_id", "ordinal", clean_name(col("column_name")).alias("clean_name")
    )
    collision_counts = with_name_collision_count(
        sanitized_df, "clean_name", ["table_id"]
    )
    return collision_counts.selectExpr(
        *sanitized_df.columns, "n_sharing > 1 AS collides"
    )


def compute_load_order(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Assign tables to topological levels by foreign key. Tables in the same `wave` can load in parallel."""
    dependencies = columns.filter("side = 'source'").selectExpr(
        "table_id AS node", "ref_table_id AS needs"
    )
    levels = topological_levels(tables.selectExpr("table_id AS node"), dependencies)
    return levels.selectExpr("node AS table_id", "wave", "wave IS NULL AS blocked")
