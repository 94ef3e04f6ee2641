"""Maintenance jobs for repairing the type tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayside.operators.cursor import high_water_marks, with_cursor
from quayside.operators.keyed import latest_per_key
from quayside.operators.records import ISSUE_KEY, get_valid_versions
from quayside.operators.stored import STORED_ORDER, UPDATE_COLUMN
from quayside.scratch import materialize
from quayside.sinks.type_tables import TypeTables


def get_changed_keys(
    feed: DataFrame, stored_df: DataFrame, update_column: str = UPDATE_COLUMN
) -> DataFrame:
    """Return issue keys of any type updated after their project's cursor. Projects without a cursor are skipped."""
    cursors_df = high_water_marks(stored_df, update_column)
    return (
        with_cursor(get_valid_versions(feed), cursors_df)
        .filter("updated > cursor")
        .select(*ISSUE_KEY)
        .distinct()
    )


def delete_keys(tables: TypeTables, keys: DataFrame) -> None:
    """Delete issues by key (`jira`, `project_key`) from every table that contains them."""
    tables.merge(delete=keys)


def repair_duplicate_keys(
    export_df: DataFrame, types: DataFrame, tables: TypeTables
) -> DataFrame:
    """Write `export_df` to `tables`, keeping only the latest row per key, and return the duplicate keys."""
    keyed_df = export_df.filter("jira IS NOT NULL").select(
        *ISSUE_KEY, *STORED_ORDER, "type_name"
    )
    latest_by_type = latest_per_key(
        keyed_df, [*ISSUE_KEY, "type_name"], STORED_ORDER, count("*").alias("n")
    )
    count_exprs = F.sum("n").alias("n_rows"), count("*").alias("n_types")
    latest_by_issue = latest_per_key(
        latest_by_type, ISSUE_KEY, STORED_ORDER, *count_exprs
    )
    duplicate_keys = materialize(
        latest_by_issue.filter("n_rows > 1").selectExpr(
            "project_key",
            "jira",
            "n_rows",
            "n_types",
            "row_id AS kept_row_id",
            "type_name AS kept_type",
        )
    )
    stale_row_ids = materialize(
        keyed_df.join(duplicate_keys, ISSUE_KEY)
        .filter("row_id != kept_row_id")
        .select("row_id")
    )
    tables.restore(export_df.join(stale_row_ids, "row_id", "left_anti"), types)
    return duplicate_keys
