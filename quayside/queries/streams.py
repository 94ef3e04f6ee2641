"""Streaming queries that run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.queries.site import (
    SYNC_SETTINGS,
    select_issue_states,
    create_temp_dataset,
    create_temp_issue_tables,
    read_tables,
)
from quayside.sources.folder import read_table, repartition_if_small, stream_table
from quayside.streaming.appends import append_table, land_pages
from quayside.streaming.monitors import monitor_feed_health, monitor_fields
from quayside.streaming.runner import await_all
from quayside.streaming.upserts import upsert_issues


def _read_json_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(stream_table(spark, data_dir, name), data_dir, name)


def stream_issue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into the issue type tables, handling late records and type changes.

    Returns the latest version of every issue whose type has a table, regardless of arrival order or
    duplicate deliveries.
    """
    tables = create_temp_issue_tables(spark)
    feed_df = _read_json_stream(spark, data_dir, "issue_feed")
    fields_df, types_df = read_tables(spark, data_dir, "tracker_fields", "issue_types")
    await_all(
        upsert_issues(
            feed_df,
            tables,
            fields_df,
            types_df,
            f"{tables.path}/checkpoint",
            SYNC_SETTINGS,
        )
    )
    return select_issue_states(tables.read(), fields_df).drop("n_histories")


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode search pages into a landing table of issue records as they arrive.

    Returns one row per page and position, including retried pages. Each row is written exactly once,
    even across restarts. Unreadable pages are quarantined.
    """
    base_dir = create_temp_dataset(spark).path
    pages_df = _read_json_stream(spark, data_dir, "search_pages")
    await_all(
        *land_pages(
            pages_df,
            f"{base_dir}/landing",
            f"{base_dir}/quarantine",
            f"{base_dir}/checkpoint",
        )
    )
    return spark.read.parquet(f"{base_dir}/landing").drop("payload")


def stream_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the fee ledger as a stream, with the same types as a snapshot copy, logging each batch's row count."""
    base_dir = create_temp_dataset(spark).path
    entries_df = stream_table(spark, data_dir, "fee_entries")
    await_all(
        append_table(entries_df, f"{base_dir}/fee_entries", f"{base_dir}/checkpoint")
    )
    return spark.read.parquet(f"{base_dir}/fee_entries").drop("memo", "voucher")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record counts and ingestion lag per project and update date from the streaming feed.

    A version is late if it was fetched more than a day after its update. Fetches are deduplicated no
    matter how far apart the duplicates arrive.
    """
    dataset = create_temp_dataset(spark)
    health_table = dataset.table("feed_health")
    await_all(
        monitor_feed_health(
            _read_json_stream(spark, data_dir, "issue_feed"),
            health_table,
            f"{dataset.path}/checkpoint",
        )
    )
    return health_table.read()


def stream_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each project first used each field in the streaming feed.

    Returns one row per project and field that has been populated. A field whose `in_dictionary` is
    false will be loaded under its raw id.
    """
    dataset = create_temp_dataset(spark)
    feed_df = _read_json_stream(spark, data_dir, "issue_feed")
    usage_table = dataset.table("fields_seen")
    await_all(
        monitor_fields(
            feed_df,
            read_table(spark, data_dir, "tracker_fields"),
            usage_table,
            f"{dataset.path}/checkpoint",
        )
    )
    return usage_table.read()
