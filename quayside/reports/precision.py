"""Reports on precision loss from casting decimals to 32-bit floats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DecimalType

from quayside.functions.floats import ERROR_DIGITS, loses_precision, float_error
from quayside.functions.names import column
from quayside.reports.profiles import aggregate_per_column
from quayside.session import create_local_df


def float_losses(rows: DataFrame) -> DataFrame:
    """Return the value count, lossy float cast count and maximum absolute error per top-level decimal column."""
    scales = {
        field.name: field.dataType.scale
        for field in rows.schema
        if isinstance(field.dataType, DecimalType)
    }
    if not scales:
        schema = "column_name string, n_values bigint, n_altered bigint, max_abs_error double"
        return create_local_df(rows.sparkSession, [], schema)

    def build_metrics(error: Column, scale: int) -> list[Column]:
        return [
            count(error).alias("n_values"),
            count_if(loses_precision(error, scale)).alias("n_altered"),
            (F.max(F.abs(error)) / 10**ERROR_DIGITS).alias("max_abs_error"),
        ]

    errors = rows.select(*(float_error(column(name)).alias(name) for name in scales))
    return aggregate_per_column(
        errors,
        {name: build_metrics(column(name), scale) for name, scale in scales.items()},
    )


def find_float_collisions(rows: DataFrame, key: str) -> DataFrame:
    """Return `low`, `high`, `n_values` and `n_rows` per group of distinct `key` values that cast to one float."""
    value_counts = (
        rows.groupBy(column(key).alias("value"))
        .agg(count("*").alias("n"))
        .filter("value IS NOT NULL")
    )
    return (
        value_counts.groupBy(col("value").cast("float").alias("as_float"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("n_values"),
            F.sum("n").alias("n_rows"),
        )
        .filter("n_values > 1")
        .drop("as_float")
    )
