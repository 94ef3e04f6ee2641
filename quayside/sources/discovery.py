"""Select tables to replicate from a catalog of (`dialect`, `table_schema`, `table_name`, `table_type`)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64


def filter_discoverable_tables(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to base tables for Oracle. Other dialects also keep views."""
    return catalog.filter("dialect != 'oracle' OR table_type = 'BASE TABLE'")


def is_selected(exclude: Collection[str] = (), include: Collection[str] = ()) -> Column:
    """Build a predicate that selects tables by exact name. A non-empty `include` overrides `exclude`."""
    table_name = col("table_name")
    return (
        table_name.isin(list(include)) if include else ~table_name.isin(list(exclude))
    )


def select_tables(
    catalog: DataFrame, exclude: Collection[str] = (), include: Collection[str] = ()
) -> DataFrame:
    return filter_discoverable_tables(catalog).filter(is_selected(exclude, include))


def table_id(source_name: str, schema: str) -> Column:
    """Hash the source name, schema and `table_name` into an ID that is stable across runs."""
    return xxhash64(lit(source_name), lit(schema), "table_name")
