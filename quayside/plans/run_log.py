"""Log replication runs using the schema that `reports.copy_log` and `reports.models` expect."""

from __future__ import annotations

import secrets
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from quayside.plans.replication import ReplicationReport, TableOutcome
from quayside.session import create_local_df
from quayside.sinks.target import Target
from quayside.sources.discovery import table_id

_ATTEMPT_SCHEMA = """
    table_name string, started_at timestamp_ntz, source_rows bigint, size_bytes bigint, modified_before timestamp_ntz,
    modified_polls array<timestamp_ntz>, upload_seconds double, error_text string
"""


def _to_naive_utc(timestamp: datetime | None) -> datetime | None:
    return timestamp and timestamp.astimezone(UTC).replace(tzinfo=None)


def _build_attempt_row(outcome: TableOutcome) -> tuple:
    n_rows, modified_before, polls = None, None, []
    if outcome.result:
        n_rows = outcome.result.n_rows
        if check := outcome.result.check:
            # If the warehouse reports no modification time, the write was confirmed from its rows,
            # so fall back to the attempt's end time.
            modified_after = check.modified_after or outcome.started_at + timedelta(
                seconds=outcome.seconds
            )
            modified_before = _to_naive_utc(check.modified_before)
            polls = [_to_naive_utc(modified_after)]
    return (
        outcome.table_name,
        _to_naive_utc(outcome.started_at),
        n_rows,
        outcome.size_bytes,
        modified_before,
        polls,
        outcome.seconds,
        outcome.error,
    )


def record_run(
    spark: SparkSession,
    report: ReplicationReport,
    run_log: Target,
    source_name: str = "",
) -> None:
    """Append one row per attempted table to the run log, including failures.

    `table_id` is stable across runs. Databases that share a log must each use a distinct `source_name`.
    """
    attempt_rows = [
        _build_attempt_row(outcome)
        for outcome in report.outcomes
        if outcome.status != "skipped"
    ]
    run_id = lit(secrets.randbits(63)).cast("bigint")
    attempts_df = create_local_df(spark, attempt_rows, _ATTEMPT_SCHEMA).select(
        xxhash64(run_id, "table_name").alias("attempt_id"),
        run_id.alias("run_id"),
        table_id(source_name, report.schema).alias("table_id"),
        lit(report.settings.mode).alias("write_mode"),
        lit(bool(report.settings.staging)).alias("staged"),
        "*",
    )
    run_log.append(attempts_df.hint("rebalance"))


def get_logged_tables(attempts_df: DataFrame) -> DataFrame:
    """Return the distinct (`table_id`, `table_name`) pairs in a run log, for use as the reports' catalog."""
    return attempts_df.select("table_id", "table_name").distinct()
