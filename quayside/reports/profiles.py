"""Source table profiles, each computed in a single pass without shuffling input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, VariantType

from quayside.functions.names import column, spark_identifier, spark_literal
from quayside.functions.sizes import CHUNK_BYTES, piece_count_column, total_bytes
from quayside.operators.schemas import union_by_name

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14

_NON_KEY_TYPES = (BinaryType, ArrayType, MapType, StructType, VariantType)


def profile_each_table(
    tables: Mapping[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profiler` to each table and union the results, labeled by `table_name`."""
    return union_by_name(
        profiler(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def aggregate_per_column(
    rows: DataFrame, aggregates: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute all aggregates in a single scan and return one row per `column_name`."""
    column_stats = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_rows(rows: DataFrame) -> DataFrame:
    return rows.agg(count("*").alias("n_rows"))


def count_values(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows and non-null values per group and non-grouping column, with its 1-based `ordinal` and `data_type`."""
    fields = [field for field in rows.schema if field.name not in by]
    column_stats_sql = ", ".join(
        f"""struct({spark_literal(field.name)} AS column_name,
                   {spark_literal(field.dataType.simpleString())} AS data_type,
                   count({spark_identifier(field.name)}) AS n_values)"""
        for field in fields
    )
    return (
        rows.groupBy(*by)
        .agg(
            count("*").alias("n_rows"), expr(f"array({column_stats_sql}) AS described")
        )
        .selectExpr(*by, "n_rows", "posexplode(described) AS (n, facts)")
        .selectExpr(
            *by,
            "facts.column_name",
            "facts.data_type",
            "n + 1 AS ordinal",
            "n_rows",
            "facts.n_values",
        )
    )


def measure_size(rows: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Compute the row count, byte size and chunk count of a table whose source reports no size."""
    size_stats = rows.agg(
        count("*").alias("n_rows"), total_bytes(rows.schema).alias("size_bytes")
    )
    return size_stats.withColumn(
        "n_pieces", piece_count_column(col("size_bytes"), piece_bytes)
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute null counts and approximate distinct counts for candidate key or split columns."""

    def build_metrics(value: Column) -> list[Column]:
        sketch = hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _SKETCH_BITS)
        return [
            count("*").alias("n_rows"),
            count_if(isnull(value)).alias("n_nulls"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    candidate_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _NON_KEY_TYPES)
    ]
    return aggregate_per_column(
        rows, {name: build_metrics(column(name)) for name in candidate_columns}
    )
