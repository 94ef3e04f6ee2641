"""Collect source and target table metadata in the format `reports.catalogs` expects, without reading any rows."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quayside.session import collect_metadata, create_local_df, run_concurrently
from quayside.sinks.target import Dataset
from quayside.sources.discovery import filter_discoverable_tables, table_id
from quayside.sources.relational import RelationalSource

log = logging.getLogger(__name__)

_COLUMN_METADATA_SCHEMA = "table_id bigint, side string, ordinal int, column_name string, data_type string, is_nullable boolean"


class Inventory(NamedTuple):
    """Metadata with one row per table in `tables` and one per source or target column (see `side`) in `columns`."""

    tables: DataFrame
    columns: DataFrame


def _get_column_metadata(table: Row, side: str, schema: StructType) -> list[tuple]:
    return [
        (
            table.table_id,
            side,
            ordinal,
            field.name,
            field.dataType.simpleString(),
            field.nullable,
        )
        for ordinal, field in enumerate(schema, start=1)
    ]


def build_inventory(
    spark: SparkSession,
    source: RelationalSource,
    schema: str,
    dataset: Dataset,
    source_name: str = "",
) -> Inventory:
    """Describe the tables in `schema` and their replicas in `dataset`. Unreadable tables have no source columns."""

    def describe_table(table: Row) -> list[tuple]:
        target = dataset.table(table.table_name)
        target_columns = (
            _get_column_metadata(table, "target", target.read().schema)
            if target.exists()
            else []
        )
        try:
            return target_columns + _get_column_metadata(
                table, "source", source.columns(schema, table.table_name)
            )
        except Exception as error:
            log.warning("Could not describe %s.%s: %s", schema, table.table_name, error)
            return target_columns

    id_columns = {
        "table_id": table_id(source_name, schema),
        "source_name": lit(source_name),
    }
    tables_df = filter_discoverable_tables(source.tables(schema)).withColumns(
        id_columns
    )
    tables = collect_metadata(tables_df, f"tables in {schema}")
    column_metadata = [
        row
        for table_columns in run_concurrently(spark, describe_table, tables)
        for row in table_columns
    ]
    return Inventory(
        create_local_df(spark, tables, tables_df.schema),
        create_local_df(spark, column_metadata, _COLUMN_METADATA_SCHEMA),
    )
