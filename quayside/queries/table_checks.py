"""Profiling and data quality checks for the registry tables, before and after replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.ranges import compute_balanced_ranges
from quayside.queries.site import REGISTRY_KEYS, read_tables_by_name, read_tables
from quayside.reports.precision import find_float_collisions, float_losses
from quayside.reports.profiles import (
    count_rows,
    measure_size,
    profile_each_table,
    profile_columns,
)
from quayside.reports.replicas import ForeignKey, diff_snapshots, find_orphaned_keys
from quayside.sources.folder import read_table

FOREIGN_KEYS = (
    ForeignKey("fee_entries", "permit_id", parent="permits"),
    ForeignKey("fee_entries", "office_id", parent="offices"),
    ForeignKey("permits", "office_id", parent="offices"),
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a nightly run processes in each registry table, the source catalog and the issue feed."""
    return profile_each_table(
        read_tables_by_name(
            spark, data_dir, *REGISTRY_KEYS, "source_tables", "issue_feed"
        ),
        count_rows,
    )


def table_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, byte size and number of write chunks for tables without size statistics.

    Size is measured on the uncompressed values, which is what a warehouse counts against its
    request limit.
    """
    return profile_each_table(
        read_tables_by_name(
            spark, data_dir, *REGISTRY_KEYS, "permits_prior", "issue_feed"
        ),
        measure_size,
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per column, to help choose keys and partition columns."""
    return profile_each_table(
        read_tables_by_name(spark, data_dir, "permits", "fee_entries"), profile_columns
    )


def balanced_scan_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split permit_id into sixteen ranges with nearly equal row counts.

    Returns one row per range, with its minimum and maximum key and exact row count. Equal-width
    ranges would leave most connections idle, since the keys have large gaps.
    """
    return compute_balanced_ranges(
        read_table(spark, data_dir, "permits"), "permit_id", pieces=16
    )


def decimal_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost by casting each decimal column to a 32-bit float.

    `n_altered` counts the values that do not round-trip when the float is rounded to the column's
    scale. A nonzero count is a reason to replicate decimals exactly.
    """
    return profile_each_table(
        read_tables_by_name(spark, data_dir, *REGISTRY_KEYS), float_losses
    )


def float_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt numbers that collide when cast to 32-bit floats.

    Returns one row per float shared by two or more distinct receipts. Using the replicated column as
    a join key would match the wrong entries.
    """
    collisions_df = find_float_collisions(
        read_table(spark, data_dir, "fee_entries"), "receipt_no"
    )
    return collisions_df.toDF("low_receipt", "high_receipt", "n_receipts", "n_entries")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permits inserted, deleted or updated since the prior snapshot.

    For an update, `changed_columns` lists the columns that differ. All shared columns are compared
    exactly, so this also detects changes that did not update `changed_at`.
    """
    return diff_snapshots(
        *read_tables(spark, data_dir, "permits_prior", "permits"), keys=["permit_id"]
    )


def replica_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, which can occur when tables are replicated at different times.

    Returns one row per foreign key and missing value, with the count and lowest primary key of the
    referencing rows. Null foreign keys are not treated as orphans.
    """
    return find_orphaned_keys(
        read_tables_by_name(spark, data_dir, *REGISTRY_KEYS),
        REGISTRY_KEYS,
        FOREIGN_KEYS,
    )
