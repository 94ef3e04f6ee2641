"""Validate issue records and select the latest version of each issue.

A *feed* has one row per ingested record: `fetch_id`, `project_key`, `fetched_at` and the JSON
`payload`. Rows with the same `fetch_id` are duplicates. A record is a valid *version* of an issue
if it is a JSON object with a string key and a valid update timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from quayside.functions.json_values import string_at
from quayside.functions.times import parse_tracker_time
from quayside.operators.columns import with_columns_computed_once
from quayside.operators.keyed import latest_per_key
from quayside.operators.parsing import with_json_object
from quayside.operators.sequence import add_sequence_columns

# An issue is identified by its key within a project. The high-cardinality column comes first to speed up sorts.
ISSUE_KEY = ["jira", "project_key"]

# Versions are ordered by update time, with ties broken by ingestion order.
VERSION_ORDER = ["updated", "fetch_id", "position"]


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Select only `fetch_id` and the required columns first, since every column is shuffled."""
    return df.distinct()


def parse_json_payloads(feed_df: DataFrame) -> DataFrame:
    """Parse each payload into the variant `record`, dropping rows whose payload is not a JSON object."""
    return with_json_object(feed_df, "payload", "record").filter("record IS NOT NULL")


def with_issue_identity(parsed_df: DataFrame) -> DataFrame:
    """Add the issue key `jira`, the `updated` timestamp and `type_name`, all extracted from `record`."""
    record = col("record")
    extracted_df = with_columns_computed_once(
        parsed_df,
        jira=string_at(record, "$.key"),
        type_name=string_at(record, "$.fields.issuetype.name"),
        _updated=string_at(record, "$.fields.updated"),
    )
    return with_columns_computed_once(
        extracted_df, updated=parse_tracker_time(col("_updated"))
    ).drop("_updated")


def rejection_reason() -> Column:
    """Return the rejection reason for a row from `with_issue_identity`, or null if it is a valid version."""
    return expr("""
        CASE WHEN record IS NULL THEN if(coalesce(payload, '') = '', 'no_payload', 'not_json')
             WHEN jira IS NULL THEN 'no_key'
             WHEN updated IS NULL THEN 'bad_updated' END
    """)


def validate_records(feed_df: DataFrame) -> DataFrame:
    """Add the parsed `record`, its identifying columns and a rejection `reason` (null for valid versions).

    `position` orders records ingested together. It is always 0 here, as a feed has one record per fetch.
    """
    records_df = with_issue_identity(with_json_object(feed_df, "payload", "record"))
    return records_df.withColumns({"position": lit(0), "reason": rejection_reason()})


def get_valid_versions(feed_df: DataFrame) -> DataFrame:
    """Return the records that pass validation."""
    return validate_records(feed_df).filter("jira IS NOT NULL AND updated IS NOT NULL")


def get_latest_versions(feed_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return the identifying columns of each issue's latest version, plus `extra_columns` computed from its `record`."""
    versions_df = (
        get_valid_versions(feed_df)
        .withColumns(extra_columns)
        .select(*ISSUE_KEY, *VERSION_ORDER, "type_name", *extra_columns)
    )
    return latest_per_key(versions_df, ISSUE_KEY, VERSION_ORDER)


def get_latest_and_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the latest version of each issue with its payload, plus the deduplicated rejected records.

    Each rejected record gets its own grouping key, so a single pass over the source yields both.
    """
    rejected_key = when(isnotnull("reason"), struct("fetch_id", "position")).alias(
        "_alone"
    )
    records_df = validated_df.select(
        *ISSUE_KEY,
        rejected_key,
        *VERSION_ORDER,
        "type_name",
        "fetched_at",
        "reason",
        "payload",
    )
    return latest_per_key(records_df, [*ISSUE_KEY, "_alone"], VERSION_ORDER).drop(
        "_alone"
    )


def build_version_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per issue version. `valid_to` is null for the current version."""
    status = string_at(col("record"), "$.fields.status.name").alias("status")
    versions_df = get_valid_versions(feed_df).select(
        *ISSUE_KEY, "updated", "fetch_id", "type_name", status
    )
    versions_df = latest_per_key(versions_df, [*ISSUE_KEY, "updated"], ["fetch_id"])
    return add_sequence_columns(
        versions_df, ISSUE_KEY, ["updated"], carry=["type_name"]
    ).selectExpr(
        "project_key",
        "jira",
        "updated AS valid_from",
        "next.updated AS valid_to",
        "int(sequence_no) AS version_no",
        "fetch_id",
        "type_name",
        "status",
        "sequence_no > 1 AND type_name IS DISTINCT FROM previous.type_name AS type_changed",
    )
