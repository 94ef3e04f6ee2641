"""Projections that adapt a table's columns to the types a target supports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import DecimalType

from quayside.functions.names import column


def cast_decimals(df: DataFrame, target_type: str | None = "float") -> DataFrame:
    """Cast top-level decimal columns to `target_type`, or leave them unchanged if it is None.

    A 32-bit float keeps about seven significant digits. `reports.precision` measures the precision loss.
    """
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    if target_type is None or not decimal_cols:
        return df
    return df.select(
        *(
            (
                column(name).cast(target_type).alias(name)
                if name in decimal_cols
                else column(name)
            )
            for name in df.columns
        )
    )


def drop_columns_by_type(
    df: DataFrame, excluded_types: Collection[str] = ("binary",)
) -> DataFrame:
    """Drop top-level columns whose type is in `excluded_types`, such as "binary", "array" or "map"."""
    return df.select(
        *(
            column(field.name)
            for field in df.schema
            if field.dataType.typeName() not in excluded_types
        )
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse a
    record once per condition. Spark does not inline across a generator, so a single-row generator
    acts as an optimization barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
