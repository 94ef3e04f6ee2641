"""Reports on synced issues across all issue type tables. See `operators.stored` for the input format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead

from quayside.functions.times import TRACKER_ZONE, seconds_between, to_local_time
from quayside.operators.graphs import connected_components, find_roots
from quayside.operators.keyed import join_per_key
from quayside.operators.sequence import add_sequence_columns
from quayside.operators.stored import current_rows
from quayside.scratch import materialize, staged

# An issue's status transitions in time order. They come from a single row, so sorting needs no shuffle.
_TRANSITIONS = """
    sort_array(filter(
        flatten(transform(changelog.histories, (history, history_no) ->
            transform(coalesce(history.items, array()), (item, item_no) ->
                named_struct('at', history.created, 'history_no', history_no, 'item_no', item_no,
                             'field', item.field, 'status', item.fromstring)))),
        change -> change.field = 'status' AND change.at IS NOT NULL))
"""
_STATUS_INTERVALS = """
    transform(transitions, (change, n) ->
        named_struct('status', change.status, 'began', if(n = 0, creation, transitions[n - 1].at), 'ended', change.at))
"""


def flatten_changelogs(stored: DataFrame) -> DataFrame:
    """Flatten issue changelogs to one row per field change."""
    return (
        current_rows(stored, "changelog.histories")
        .selectExpr(
            "project_key", "jira", "posexplode(histories) AS (history_no, history)"
        )
        .selectExpr("*", "posexplode(history.items) AS (item_no, item)")
        .selectExpr(
            "project_key",
            "jira",
            "history_no",
            "item_no",
            "history.created AS changed_at",
            "history.author.name AS author",
            "item.field AS field_name",
            "item.fromstring AS from_value",
            "item.tostring AS to_value",
        )
    )


def compute_status_durations(stored: DataFrame) -> DataFrame:
    """Count completed status intervals per project, type and status, with their total and exact median hours."""
    group_keys = ["project_key", "type_name", "status"]
    issue_keys = ["project_key", "type_name", "row_id"]
    intervals = (
        current_rows(
            stored, "type_name", "creation", expr(_TRANSITIONS).alias("transitions")
        )
        .withColumn(
            "stays",
            expr(
                f"filter({_STATUS_INTERVALS}, stay -> stay.status IS NOT NULL AND stay.ended >= stay.began)"
            ),
        )
        .selectExpr(
            *issue_keys, "stays.status AS statuses", "posexplode(stays) AS (n, stay)"
        )
        .select(
            *issue_keys,
            "stay.status",
            seconds_between(col("stay.began"), col("stay.ended")).alias("seconds"),
            expr("array_position(statuses, stay.status) = n + 1 AS first_of_issue"),
        )
    )
    # Compute the median by rank, since Spark's built-in median collects a group's values in one task.
    median_filter = (
        "FILTER (WHERE sequence_no IN ((group_size + 1) div 2, group_size div 2 + 1))"
    )
    return (
        add_sequence_columns(intervals, group_keys, ["seconds", "row_id"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_stays"),
            count_if("first_of_issue").alias("n_issues"),
            expr("double(sum(seconds)) / 3600 AS total_hours"),
            expr(
                f"double(sum(seconds) {median_filter}) / count(*) {median_filter} / 3600 AS median_hours"
            ),
        )
    )


def compute_daily_backlog(
    stored: DataFrame, time_zone: str = TRACKER_ZONE
) -> DataFrame:
    """Count opened, resolved and still-open issues per project and day in `time_zone`, including inactive days."""
    issues = current_rows(stored, "creation", "resolue").filter("creation IS NOT NULL")
    events = issues.selectExpr(
        "project_key",
        "stack(2, creation, true, if(resolue < creation, creation, resolue), false) AS (at, opens)",
    )
    daily_counts = (
        events.filter("at IS NOT NULL")
        .groupBy(
            "project_key", to_local_time(col("at"), time_zone).cast("date").alias("day")
        )
        .agg(count_if("opens").alias("opened"), expr("count_if(NOT opens) AS resolved"))
    )
    # Each window partition has at most one row per day, so the date range bounds its size.
    day_window = Window.partitionBy("project_key").orderBy("day")
    backlog = daily_counts.withColumns(
        {
            "n_open": F.sum(expr("opened - resolved")).over(day_window),
            "next_day": lead("day").over(day_window),
        }
    )
    return backlog.selectExpr(
        "*", "explode(sequence(0, coalesce(datediff(next_day, day) - 1, 0))) AS quiet"
    ).selectExpr(
        "project_key",
        "date_add(day, quiet) AS local_day",
        "if(quiet = 0, opened, 0) AS n_opened",
        "if(quiet = 0, resolved, 0) AS n_resolved",
        "n_open",
    )


def find_hierarchy_roots(stored: DataFrame) -> DataFrame:
    """Return each issue's root ancestor and depth, with `cyclic` set if its parent chain contains a cycle."""
    parents = current_rows(stored, "parent.key", keys=["jira"]).selectExpr(
        "jira AS node", "key AS parent"
    )
    with staged(parents) as nodes:
        return find_roots(nodes).selectExpr(
            "node AS jira", "root AS root_key", "depth", "root IS NULL AS cyclic"
        )


def find_linked_groups(stored: DataFrame) -> DataFrame:
    """Return the smallest key and the size of each issue's connected component in the link graph."""
    nodes = stored.filter("jira IS NOT NULL").selectExpr("jira AS node").distinct()
    edges = stored.selectExpr(
        "jira AS source", "explode(liens.outwardissue.key) AS target"
    )
    with staged(nodes) as staged_nodes:
        components = materialize(
            connected_components(staged_nodes, edges).selectExpr(
                "node AS jira", "leader AS group_key"
            )
        )
    group_sizes = (
        components.groupBy("group_key")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    joined_df = join_per_key(components, group_sizes, ["group_key"], "left")
    return joined_df.selectExpr(
        "jira", "group_key", "coalesce(group_size, 1) AS group_size"
    )
