"""Analytics queries over the synced issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.json_values import string_at
from quayside.operators.records import ISSUE_KEY, get_latest_versions
from quayside.queries.site import read_feed
from quayside.reports import issues
from quayside.reports.models import suggest_types
from quayside.sources.folder import read_table


def changelog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten issue changelogs into field change events.

    Returns one row per history item in each issue's current row, indexed by `history_no` and
    `item_no`, with the author, field, timestamp, and old and new values.
    """
    return issues.flatten_changelogs(read_table(spark, data_dir, "stored_issues"))


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long issues spend in each status.

    An interval runs from issue creation or a status change to the next status change; open intervals
    are excluded. Returns one row per project, type and status, with the exact median.
    """
    return issues.compute_status_durations(read_table(spark, data_dir, "stored_issues"))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, resolved and still-open issues per project and local date.

    Dates are gap-filled from a project's first opened issue to its last event, so `n_open` can be
    charted directly. An issue is never counted as resolved before the day it was opened.
    """
    return issues.compute_daily_backlog(read_table(spark, data_dir, "stored_issues"))


def issue_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root ancestor of every issue.

    Traverses parent links across projects and types until an issue has no stored parent. Issues whose
    parent chain contains a cycle are flagged as `cyclic` and have a null `root_key` and `depth`.
    """
    return issues.find_hierarchy_roots(read_table(spark, data_dir, "stored_issues"))


def linked_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the issue link graph, across types and projects.

    Returns one row per stored key. Links are treated as undirected and transitive. Each component
    is identified by its minimum key, and an issue without links forms its own component.
    """
    return issues.find_linked_groups(read_table(spark, data_dir, "stored_issues"))


def issue_type_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for each issue that is not stored, using a model trained on stored issue summaries.

    A sync drops issues with a missing or unlisted type. To help triage them, `suggested_type` gives
    the most likely type alongside the tracker's `actual_type`.
    """
    stored_df = read_table(spark, data_dir, "stored_issues")
    latest_df = get_latest_versions(
        read_feed(spark, data_dir), summary=string_at(col("record"), "$.fields.summary")
    )
    missing_df = latest_df.join(
        stored_df.select(*ISSUE_KEY).distinct(), ISSUE_KEY, "left_anti"
    )
    return suggest_types(
        examples=stored_df.selectExpr(
            "project_key", "intitule AS summary", "type_name"
        ),
        issues=missing_df.selectExpr(
            "project_key", "jira", "type_name AS actual_type", "summary"
        ),
    )
