"""Read-only reports that compare the issue feed with the warehouse before or between syncs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    percentile_approx,
    when,
)

from quayside.functions.times import TRACKER_ZONE, cursor_text, seconds_between
from quayside.operators.cursor import (
    high_water_marks,
    is_after_cursor,
    update_time,
    updated_since,
    with_cursor,
)
from quayside.operators.dictionaries import TYPE_KEY, with_routed_flag
from quayside.operators.records import (
    ISSUE_KEY,
    get_latest_versions,
    get_valid_versions,
)
from quayside.operators.stored import UPDATE_COLUMN


def get_project_cursors(
    stored: DataFrame,
    types: DataFrame,
    update_column: str = UPDATE_COLUMN,
    time_zone: str = TRACKER_ZONE,
) -> DataFrame:
    """Return each project's table and row counts, high-water mark and search cursor for the next sync."""
    project_stats = stored.groupBy("project_key").agg(
        count_distinct("type_name").alias("n_tables"),
        count("*").alias("n_rows"),
        F.max(update_time(stored.schema, update_column)).alias("last_update"),
    )
    return (
        project_stats.join(
            types.select("project_key").distinct(), "project_key", "full"
        )
        .fillna(0, ["n_tables", "n_rows"])
        .withColumn("cursor_text", cursor_text(col("last_update"), time_zone))
        .withColumn("load_kind", expr("if(last_update IS NULL, 'full', 'incremental')"))
    )


def _get_stored_keys(stored: DataFrame, update_column: str) -> DataFrame:
    updated_at = update_time(stored.schema, update_column).alias("updated")
    return stored.filter("jira IS NOT NULL").select(*ISSUE_KEY, "type_name", updated_at)


def build_change_plan(
    feed: DataFrame,
    stored: DataFrame,
    types: DataFrame,
    exclude_types: Collection[str] = (),
    update_column: str = UPDATE_COLUMN,
) -> DataFrame:
    """Return the issues the next sync would process, with the planned `action` for each."""
    watermarks = high_water_marks(stored, update_column)
    changed_df = with_routed_flag(
        updated_since(get_latest_versions(feed), watermarks), types, exclude_types
    )
    keys_df = _get_stored_keys(stored, update_column)
    # Types per key are bounded by the project's table count, but update times per key are unbounded.
    key_stats = keys_df.groupBy(*ISSUE_KEY).agg(
        count("*").alias("n_stored"), collect_set("type_name").alias("held_as")
    )
    stored_versions = (
        keys_df.select(*ISSUE_KEY, "updated")
        .distinct()
        .withColumn("time_held", lit(True))
    )
    action_sql = """CASE WHEN NOT routed THEN if(n_stored = 0, 'skip', 'drop')
                     WHEN n_stored = 0 THEN 'insert'
                     WHEN NOT array_contains(held_as, type_name) THEN 'move'
                     WHEN time_held THEN 'refetch' ELSE 'update' END AS action"""
    return (
        changed_df.join(key_stats, ISSUE_KEY, "left")
        .join(stored_versions, [*ISSUE_KEY, "updated"], "left")
        .fillna(0, ["n_stored"])
        .selectExpr(
            "project_key", "jira", "updated", "type_name", "n_stored", action_sql
        )
    )


def reconcile(
    feed: DataFrame,
    stored: DataFrame,
    types: DataFrame,
    exclude_types: Collection[str] = (),
    update_column: str = UPDATE_COLUMN,
) -> DataFrame:
    """Return issues that differ between the tracker and the warehouse, flagging those the next sync would repair."""
    watermarks = high_water_marks(stored, update_column)
    latest_df = get_latest_versions(feed).withColumnRenamed("updated", "source_updated")
    source_df = with_routed_flag(latest_df, types, exclude_types)
    target_df = (
        _get_stored_keys(stored, update_column)
        .groupBy(*ISSUE_KEY)
        .agg(F.max("updated").alias("stored_updated"), count("*").alias("n_stored"))
    )
    finding_sql = """CASE WHEN n_stored IS NULL THEN if(routed, 'missing', NULL)
                      WHEN source_updated IS NULL THEN 'deleted'
                      WHEN NOT routed THEN 'unwanted'
                      WHEN stored_updated IS NULL OR stored_updated < source_updated THEN 'stale'
                      WHEN stored_updated > source_updated THEN 'ahead' END"""
    findings = (
        source_df.join(target_df, ISSUE_KEY, "full")
        .withColumn("finding", expr(finding_sql))
        .filter("finding IS NOT NULL")
    )
    next_sync_repairs = is_after_cursor(col("source_updated")).alias(
        "next_sync_repairs"
    )
    return with_cursor(findings, watermarks).select(
        "project_key",
        "jira",
        "finding",
        "source_updated",
        "stored_updated",
        next_sync_repairs,
    )


def summarize_fanout(
    load_summary: DataFrame,
    types: DataFrame,
    written_df: DataFrame,
    exclude_types: Collection[str] = (),
) -> DataFrame:
    """Compare a full load's issue counts with rows written per project and type, with the reason for any skipped."""
    issue_counts = (
        load_summary.fillna("", ["type_name"])
        .groupBy(*TYPE_KEY)
        .agg(F.sum("n_issues").alias("n_issues"))
    )
    listed_types = types.selectExpr(
        "project_key", "name AS type_name", "true AS listed"
    )
    outcome = (
        when(isnull("listed"), "unlisted")
        .when(col("type_name").isin(list(exclude_types)), "excluded")
        .otherwise(expr("if(n_issues = 0, 'empty', 'written')"))
    )
    return (
        issue_counts.join(listed_types, TYPE_KEY, "full")
        .join(
            written_df.groupBy(*TYPE_KEY).agg(count("*").alias("n_written")),
            TYPE_KEY,
            "left",
        )
        .fillna(0, ["n_issues", "n_written"])
        .select(*TYPE_KEY, outcome.alias("outcome"), "n_issues", "n_written")
    )


def compare_tables(
    before_df: DataFrame, after_df: DataFrame, update_column: str = UPDATE_COLUMN
) -> DataFrame:
    """Count rows before and after, and keys removed and added, for each project and type in either snapshot."""

    def tag_snapshot(df: DataFrame, is_after: bool) -> DataFrame:
        updated_at = update_time(df.schema, update_column).alias("updated")
        return df.select("jira", *TYPE_KEY, updated_at, lit(is_after).alias("is_after"))

    key_stats = (
        tag_snapshot(before_df, False)
        .union(tag_snapshot(after_df, True))
        .groupBy("jira", *TYPE_KEY)
        .agg(
            expr("count_if(NOT is_after) AS n_before"),
            expr("count_if(is_after) AS n_after"),
            expr("max(if(is_after, updated, NULL)) AS updated"),
        )
    )
    return key_stats.groupBy(*TYPE_KEY).agg(
        F.sum("n_before").alias("rows_before"),
        F.sum("n_after").alias("rows_after"),
        expr("count_if(jira IS NOT NULL AND n_after = 0) AS keys_gone"),
        expr("count_if(jira IS NOT NULL AND n_before = 0) AS keys_new"),
        F.max("updated").alias("last_update"),
    )


def compute_ingestion_lag(feed: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Summarize seconds from update to first fetch per project. Percentile rank error is at most 1/`accuracy`."""
    updates = (
        get_valid_versions(feed)
        .groupBy(*ISSUE_KEY, "updated")
        .agg(F.min("fetched_at").alias("landed"))
    )
    lag = seconds_between(col("updated"), col("landed")).cast("double")
    return (
        updates.groupBy("project_key")
        .agg(
            count("*").alias("n_updates"),
            F.max(lag).alias("max_lag"),
            percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "project_key",
            "n_updates",
            "max_lag",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )
