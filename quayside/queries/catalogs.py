"""Table selection and replication planning queries over the catalogs of all source databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.names import qualified_name
from quayside.queries.site import read_tables
from quayside.reports import catalogs
from quayside.sources.discovery import (
    filter_discoverable_tables,
    is_selected,
    select_tables,
)
from quayside.sources.folder import read_table

DENY_LIST = ("audit_trail", "job_locks", "AUDIT_TRAIL", "JOB_LOCKS")
ALLOW_LIST = ("audit_trail", "dossiers", "DOSSIERS", "no_such_table")

_NAME_COLUMNS = ["table_id", "source_name", "table_schema", "table_name"]


def catalog_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discoverable tables and flag whether each is selected with the deny-list alone and with both lists.

    Discovery returns only base tables for Oracle, and includes views for other databases. `quoted_name`
    is the identifier used to read the table, quoted to handle reserved words and special characters.
    """
    return filter_discoverable_tables(
        read_table(spark, data_dir, "source_tables")
    ).select(
        *_NAME_COLUMNS,
        qualified_name(col("table_schema"), col("table_name")).alias("quoted_name"),
        is_selected(DENY_LIST).alias("with_deny"),
        is_selected(DENY_LIST, ALLOW_LIST).alias("with_both"),
    )


def exclude_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables to copy after applying the deny-list."""
    return select_tables(
        read_table(spark, data_dir, "source_tables"), DENY_LIST
    ).select(*_NAME_COLUMNS)


def only_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables to copy when both lists are given. The allow-list overrides the deny-list."""
    return select_tables(
        read_table(spark, data_dir, "source_tables"), DENY_LIST, ALLOW_LIST
    ).select(*_NAME_COLUMNS)


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert source column names to valid warehouse identifiers and flag collisions.

    Returns one row per source column. `collides` flags columns that would share a name in the
    target; one of them must be renamed before the table can be loaded.
    """
    return catalogs.sanitize_column_names(
        read_table(spark, data_dir, "catalog_columns")
    )


def schema_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added to or removed from each source table since it was copied.

    Returns one row per replicated table. `added` and `removed` contain sorted, lowercase names. An
    overwrite recreates the tables flagged as `drifted`.
    """
    return catalogs.detect_name_drift(read_table(spark, data_dir, "catalog_columns"))


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data type and nullability drift, which comparing column names alone would miss.

    Returns one row per column that would break a write: either its `expected_type` (with decimals
    cast to float) differs from `target_type`, or it is nullable in the source but not in the target.
    """
    return catalogs.detect_type_drift(read_table(spark, data_dir, "catalog_columns"))


def replication_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the next overwrite run would create, recreate, cast and split.

    Returns one row per selected table. `action` is unreadable (no source columns), create, recreate
    (column names drifted) or overwrite. `n_pieces` is null if the table size is unknown.
    """
    tables, columns = read_tables(spark, data_dir, "source_tables", "catalog_columns")
    return catalogs.plan_overwrites(
        tables, columns, exclude=["audit_trail", "AUDIT_TRAIL"]
    )


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into dependency levels, each of which can load in parallel without violating foreign keys.

    A table's level (`wave`) is higher than that of every table it references. Tables that are part
    of a reference cycle, or depend on one, are flagged as `blocked` and have a null `wave`.
    """
    return catalogs.compute_load_order(
        *read_tables(spark, data_dir, "source_tables", "catalog_columns")
    )
