"""Reports on the replication log, which has one row per table copy attempt and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    make_dt_interval,
    sort_array,
)

from quayside.operators.keyed import join_per_key
from quayside.operators.sequence import add_sequence_columns
from quayside.sinks.confirm import ConfirmationPolicy

OVERDUE_HOURS = 168


def attempts(
    log: DataFrame, *columns: str, max_polls: int = ConfirmationPolicy.looks
) -> DataFrame:
    """Return deduplicated attempts with `columns` selected from the log or these derived columns:

    - `polls`: the target's modification time at each of the first `max_polls` polls;
    - `confirmed_at`: the 1-based index of the first poll that found a new or updated table;
    - `failed`: the attempt raised an error or was an unconfirmed overwrite;
    - `refreshed`: the attempt was a successful overwrite or append.
    """
    status_df = log.selectExpr(
        "*",
        f"slice(modified_polls, 1, {max_polls}) AS polls",
        "transform(polls, poll -> poll IS NOT NULL AND (modified_before IS NULL OR poll > modified_before)) AS newer",
        "int(nullifzero(array_position(newer, true))) AS confirmed_at",
        "error_text IS NOT NULL OR (write_mode = 'overwrite' AND confirmed_at IS NULL) AS failed",
        "NOT failed AND write_mode IN ('overwrite', 'append') AS refreshed",
    )
    return status_df.select("attempt_id", *columns).distinct()


def audit_overwrites(log: DataFrame) -> DataFrame:
    """Classify each overwrite that raised no error as `landed`, `missing` or `unchanged`."""
    overwrites = attempts(
        log.filter("write_mode = 'overwrite' AND error_text IS NULL"),
        "table_id",
        "polls",
        "confirmed_at",
    )
    verdict_sql = """CASE WHEN confirmed_at IS NOT NULL THEN 'landed'
                      WHEN array_max(polls) IS NULL THEN 'missing' ELSE 'unchanged' END AS verdict"""
    return overwrites.selectExpr("attempt_id", "table_id", verdict_sql, "confirmed_at")


def summarize_runs(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the attempt counts, copied row count and failed table names for each run."""
    attempt_stats = (
        attempts(
            log,
            "run_id",
            "table_id",
            "started_at",
            "source_rows",
            "failed",
            "refreshed",
        )
        .groupBy("run_id", expr("if(failed, table_id, NULL) AS table_id"))
        .agg(
            F.min("started_at").alias("started_at"),
            count("*").alias("n_attempts"),
            expr("sum(if(refreshed, source_rows, NULL)) AS rows_copied"),
        )
    )
    # Only failed attempts need a table name. The rest have a null table_id here and bypass the join.
    failures = attempt_stats.filter("table_id IS NOT NULL").join(
        tables.select("table_id", "table_name"), "table_id", "left"
    )
    return (
        failures.unionByName(
            attempt_stats.filter("table_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("n_attempts").alias("n_attempts"),
            expr("sum(if(table_id IS NULL, 0, n_attempts)) AS n_failed"),
            expr("coalesce(sum(rows_copied), 0) AS rows_copied"),
            array_join(sort_array(collect_set("table_name")), ", ").alias(
                "failed_tables"
            ),
        )
        .withColumn("status", expr("if(n_failed = 0, 'ok', 'failed')"))
    )


def report_replica_staleness(
    log: DataFrame, tables: DataFrame, overdue_hours: int = OVERDUE_HOURS
) -> DataFrame:
    """Return each table's last refresh, subsequent failure count and overdue flag as of the latest log entry."""
    attempts_df = attempts(log, "table_id", "started_at", "failed", "refreshed")
    refreshes = (
        attempts_df.filter("refreshed")
        .groupBy("table_id")
        .agg(F.max("started_at").alias("last_refresh"))
    )
    failures = (
        join_per_key(attempts_df.filter("failed"), refreshes, ["table_id"], "left")
        .filter("last_refresh IS NULL OR started_at > last_refresh")
        .groupBy("table_id")
        .agg(count("*").alias("failures_since"))
    )
    overdue_cutoff = log.agg(
        F.max("started_at") - make_dt_interval(hours=lit(overdue_hours))
    ).scalar()
    return (
        tables.select("table_id")
        .join(refreshes, "table_id", "left")
        .join(failures, "table_id", "left")
        .fillna(0, ["failures_since"])
        .withColumn(
            "overdue", coalesce(col("last_refresh") < overdue_cutoff, lit(True))
        )
    )


def detect_row_count_anomalies(log: DataFrame, factor: int = 2) -> DataFrame:
    """Return attempts whose source row count fell to zero or changed more than `factor`-fold since the last one."""
    row_counts = attempts(
        log.filter("source_rows IS NOT NULL"), "table_id", "started_at", "source_rows"
    )
    anomaly_sql = f"""CASE WHEN source_rows = 0 AND previous_rows > 0 THEN 'emptied'
                       WHEN {factor} * cast(source_rows AS decimal(19)) < previous_rows THEN 'shrunk'
                       WHEN source_rows > {factor} * cast(previous_rows AS decimal(19)) THEN 'grown' END AS anomaly"""
    return (
        add_sequence_columns(
            row_counts,
            ["table_id"],
            ["started_at", "attempt_id"],
            carry=["source_rows"],
        )
        .selectExpr(
            "attempt_id",
            "table_id",
            "source_rows",
            "previous.source_rows AS previous_rows",
            anomaly_sql,
        )
        .filter("anomaly IS NOT NULL")
    )
