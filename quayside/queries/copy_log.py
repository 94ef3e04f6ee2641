"""Queries over the replication run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.queries.site import read_tables
from quayside.reports import copy_log
from quayside.reports.models import predict_upload_seconds
from quayside.sources.folder import read_table

TRAINING_CUTOFF = "2024-05-15"


def write_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether overwrites that raised no error actually reached the warehouse.

    Returns one row per such attempt. A write has landed if one of the first three polls found a new
    or updated table; `confirmed_at` is that poll's number. Otherwise the table was missing or unchanged.
    """
    return copy_log.audit_overwrites(read_table(spark, data_dir, "copy_log"))


def copy_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempts, rows copied and failed tables for each run.

    An overwrite that no poll confirmed counts as failed, even if it raised no error. `failed_tables`
    can be used as the allow-list for a retry.
    """
    return copy_log.summarize_runs(
        *read_tables(spark, data_dir, "copy_log", "source_tables")
    )


def stale_replica_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's last successful refresh and flag stale replicas.

    Returns one row per source table. A table is `overdue` if it was never refreshed, or not within
    the last week of the log. `failures_since` distinguishes unattempted tables from failing ones.
    """
    return copy_log.report_replica_staleness(
        *read_tables(spark, data_dir, "copy_log", "source_tables")
    )


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in source row counts, which an overwrite would propagate to the target.

    Returns one row per attempt whose source row count fell to zero, fell below half or more than
    doubled, compared with the table's previous attempt that recorded a count.
    """
    return copy_log.detect_row_count_anomalies(read_table(spark, data_dir, "copy_log"))


def copy_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict upload durations from earlier attempts, to help plan the replication window.

    Fits a regression on size, row count, write mode and staging to attempts before `TRAINING_CUTOFF`,
    and returns `predicted_seconds` for each attempt on or after the cutoff.
    """
    input_columns = (
        "table_id",
        "started_at",
        "size_bytes",
        "source_rows",
        "staged",
        "write_mode",
        "upload_seconds",
    )
    attempts_df = copy_log.attempts(
        read_table(spark, data_dir, "copy_log"), *input_columns
    )
    is_training = expr(f"started_at < timestamp_ntz'{TRAINING_CUTOFF}'")
    predictions = predict_upload_seconds(
        attempts_df.filter(is_training),
        attempts_df.filter(~is_training).drop("upload_seconds"),
    )
    return predictions.select("attempt_id", "table_id", "predicted_seconds")
