"""Append-only streams. Spark's file sink logs each committed batch, giving exactly-once output across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.pages import with_page_summary, unpack_pages, unreadable_pages
from quayside.plans.replication import CopySettings, adapt_types
from quayside.streaming.runner import start


def _start_parquet_append(
    df: DataFrame, path: str, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    return start(
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        trigger_interval,
    )


def append_table(
    df: DataFrame,
    target_path: str,
    checkpoint: str,
    settings: CopySettings = CopySettings(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Replicate an append-only table to Parquet at `target_path`, with the same type conversions as a snapshot copy.

    Every input row is written, so `runner.rows_per_batch` and the log output of `runner.await_all` report
    how many rows each batch appended.
    """
    return _start_parquet_append(
        adapt_types(df, settings), target_path, checkpoint, trigger_interval
    )


def land_pages(
    pages_df: DataFrame,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append the records from parseable pages to `landing_path`, and malformed pages to `quarantine_path`."""
    records_df = (
        unpack_pages(pages_df)
        .filter("position IS NOT NULL")
        .selectExpr(
            "page_id",
            "position",
            "project_key",
            "fetched_at",
            "jira AS issue_key",
            "updated",
            "payload",
        )
    )
    return (
        _start_parquet_append(
            records_df, landing_path, f"{checkpoint}/landing", trigger_interval
        ),
        _start_parquet_append(
            unreadable_pages(with_page_summary(pages_df)),
            quarantine_path,
            f"{checkpoint}/quarantine",
            trigger_interval,
        ),
    )
