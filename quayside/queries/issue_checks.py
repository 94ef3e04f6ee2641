"""Read-only checks for the issue sync: cursors, pending changes and source field profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.times import cursor_text
from quayside.operators import cursor
from quayside.operators.dictionaries import TYPE_KEY
from quayside.operators.records import get_valid_versions
from quayside.operators.stored import UPDATE_COLUMN
from quayside.plans import maintenance
from quayside.queries.site import EXCLUDED_TYPES, read_feed, read_fetches, read_tables
from quayside.reports import fields, syncs
from quayside.sources.folder import read_table


def sync_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's search cursor and whether its next load is full or incremental.

    `last_update` is the latest update time across the project's tables. `cursor_text` formats it for
    the tracker's search: local time with minute precision.
    """
    return syncs.get_project_cursors(
        *read_tables(spark, data_dir, "stored_issues", "issue_types")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's latest update time across its tables, both exact and truncated to the minute."""
    return cursor.high_water_marks(
        read_table(spark, data_dir, "stored_issues"), UPDATE_COLUMN
    )


def format_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's high-water mark, formatted for the tracker's search."""
    watermarks = cursor.high_water_marks(
        read_table(spark, data_dir, "stored_issues"), UPDATE_COLUMN, by=TYPE_KEY
    )
    return watermarks.select(
        *TYPE_KEY, "last_update", cursor_text(col("cursor")).alias("cursor_text")
    )


def updated_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue versions newer than each project's cursor, or all its versions if it has no cursor."""
    watermarks = cursor.high_water_marks(
        read_table(spark, data_dir, "stored_issues"), UPDATE_COLUMN
    )
    new_versions = cursor.updated_since(
        get_valid_versions(read_feed(spark, data_dir)), watermarks
    )
    return new_versions.select("fetch_id", "project_key", "jira", "updated").distinct()


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that the next incremental sync would delete before inserting."""
    keys = maintenance.get_changed_keys(
        read_feed(spark, data_dir), read_table(spark, data_dir, "stored_issues")
    )
    return keys.select("project_key", "jira")


def sync_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next sync, listing the issues it would process and the action for each.

    The `action` is insert, update, move (to another type) or refetch (the version is already
    stored). If the issue's type has no table, it is drop for a stored issue and skip otherwise.
    """
    stored_issues, issue_types = read_tables(
        spark, data_dir, "stored_issues", "issue_types"
    )
    return syncs.build_change_plan(
        read_feed(spark, data_dir), stored_issues, issue_types, EXCLUDED_TYPES
    )


def issue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the warehouse and the tracker, including those incremental syncs never repair.

    Returns one row per key with a `finding`: deleted (at the source), unwanted (by type), missing,
    stale or ahead (of the source). If `next_sync_repairs` is false, a repair or full load is required.
    """
    stored_issues, issue_types = read_tables(
        spark, data_dir, "stored_issues", "issue_types"
    )
    return syncs.reconcile(
        read_feed(spark, data_dir), stored_issues, issue_types, EXCLUDED_TYPES
    )


def sync_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag per project, which indicates how much late-arriving data a cursor can miss.

    Lag is measured in seconds from an update to its first fetch. Use `p99` to size the sync's lookback
    window. The percentiles are approximate, whereas `max_lag` is exact.
    """
    return syncs.compute_ingestion_lag(read_feed(spark, data_dir))


def issue_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column type of every nested field path for each issue type.

    A `path` looks like `issuelinks[].type.name`. `kinds` lists the types observed at that path, and
    `column_type` is their common type, which is text for most combinations.
    """
    return fields.infer_path_types(read_fetches(spark, data_dir))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting JSON types within a project, and when each type first appeared.

    Returns one row per project, conflicting field and `kind`. A kind with a recent `first_seen` is the
    one that would break an append to a warehouse with fixed column types.
    """
    return fields.find_type_conflicts(
        read_fetches(spark, data_dir), read_table(spark, data_dir, "tracker_fields")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per project, to help choose which fields to exclude.

    Returns one row per project and dictionary field, based on the latest version of each issue. Nulls,
    empty strings, empty arrays and empty objects count as unpopulated.
    """
    return fields.compute_fill_rates(
        read_feed(spark, data_dir), read_table(spark, data_dir, "tracker_fields")
    )
