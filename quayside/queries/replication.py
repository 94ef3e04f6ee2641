"""Queries that read relational tables and replicate them to a warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import FloatType

from quayside.functions.sizes import CHUNK_BYTES, chunk_count
from quayside.operators import columns
from quayside.operators.schemas import union_by_name
from quayside.plans import replication
from quayside.plans.replication import (
    LIGHT_COPY_SETTINGS,
    CopySettings,
    ReplicationReport,
    copy_schema,
)
from quayside.plans.run_log import get_logged_tables, record_run
from quayside.plans.table_sync import propagate_deletes, sync_table
from quayside.queries.site import (
    REGISTRY_KEYS,
    create_temp_dataset,
    read_tables,
    create_registry_source,
)
from quayside.reports.copy_log import summarize_runs
from quayside.reports.profiles import count_values, measure_size, profile_each_table
from quayside.scratch import ScratchDir
from quayside.session import create_local_df
from quayside.sinks.catalog import CatalogDataset
from quayside.sinks.connector import build_connector_options
from quayside.sinks.target import Dataset
from quayside.sinks.writer import WriteSettings, write_table
from quayside.sources.folder import FolderSource, read_table
from quayside.sources.relational import open_source

# Aggregate to one row per office and month before the join, so high-volume offices do not skew it.
MONTHLY_FEES_QUERY = """
    SELECT o.office_id, m.month_start, o.office_name, m.n_entries, m.total_amount
    FROM (
        SELECT office_id,
               CAST(date_trunc('MONTH', CAST(booked_at AS DATE)) AS DATE) AS month_start,
               count(*) AS n_entries,
               CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount
        FROM fee_entries
        WHERE booked_at IS NOT NULL
        GROUP BY 1, 2
    ) m
    JOIN offices o ON o.office_id = m.office_id
"""

_COPY_SUMMARY_SCHEMA = "table_name string, status string, n_rows bigint, column_names string, n_floats int, error_text string"

_COLUMN_STATS_SCHEMA = """
    table_name string, column_name string, status string, ordinal int, is_float boolean, n_rows bigint, n_values bigint
"""


def _describe_copies(
    spark: SparkSession, report: ReplicationReport, dataset: Dataset
) -> DataFrame:
    rows = []
    for outcome in report.outcomes:
        stats = None, None, None
        if outcome.status == "ok":
            replica_df, check = (
                dataset.table(outcome.table_name).read(),
                outcome.result.check,
            )
            n_floats = sum(
                isinstance(field.dataType, FloatType) for field in replica_df.schema
            )
            stats = (
                check.n_found if check else replica_df.count(),
                ",".join(replica_df.columns),
                n_floats,
            )
        rows.append((outcome.table_name, outcome.status, *stats, outcome.error))
    return create_local_df(spark, rows, _COPY_SUMMARY_SCHEMA)


def replicate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the tables and views in the civic database's registry schema and report each outcome.

    Returns one row per listed table. Statistics are read back from the replica, where decimals are
    stored as floats. An unreadable table is reported with its `error_text` and does not stop the run.
    """
    dataset = create_temp_dataset(spark)
    report = copy_schema(
        spark,
        create_registry_source(spark, data_dir, "civic"),
        "registry",
        dataset,
        exclude=["audit_trail"],
    )
    return _describe_copies(spark, report, dataset)


def replicate_owner_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the base tables owned by REGISTRY in the treasury database and profile their columns.

    Returns one row per replicated column, with its non-null count read back from the target. A failed
    table has a single row with an empty column name.
    """
    dataset = create_temp_dataset(spark)
    source = create_registry_source(spark, data_dir, "treasury", upper_case=True)
    report = copy_schema(
        spark,
        source,
        "REGISTRY",
        dataset,
        CopySettings(piece_bytes=None),
        exclude=["AUDIT_TRAIL"],
    )
    failed_rows = [
        (name, "", "failed", None, None, None, None) for name in report.failed_tables
    ]
    failed_df = create_local_df(spark, failed_rows, _COLUMN_STATS_SCHEMA)
    if not report.copied_tables:
        return failed_df
    counts_df = profile_each_table(
        {name: dataset.table(name).read() for name in report.copied_tables},
        count_values,
    )
    copied_df = counts_df.withColumns(
        {"status": lit("ok"), "is_float": col("data_type") == "float"}
    )
    return failed_df.union(copied_df.select(*failed_df.columns))


def replicate_without_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the tables owned by REGISTRY without their binary columns, stopping at the first failure.

    Returns one row per listed table. Tables are copied in name order, and those after a failure are skipped.
    """
    dataset = create_temp_dataset(spark)
    source = create_registry_source(spark, data_dir, "treasury", upper_case=True)
    report = copy_schema(
        spark,
        source,
        "REGISTRY",
        dataset,
        LIGHT_COPY_SETTINGS,
        exclude=["ARCHIVE_FEES", "AUDIT_TRAIL"],
    )
    return _describe_copies(spark, report, dataset).drop("error_text")


def replication_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the civic database's registry, log every attempt, and summarize the run from the run log."""
    source = create_registry_source(spark, data_dir, "civic")
    run_log = create_temp_dataset(spark).table("run_log")
    report = copy_schema(
        spark, source, "registry", create_temp_dataset(spark), exclude=["audit_trail"]
    )
    record_run(spark, report, run_log, source_name="civic")
    attempts_df = run_log.read()
    return summarize_runs(attempts_df, get_logged_tables(attempts_df)).drop(
        "run_id", "started_at"
    )


def warehouse_connector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry into a new catalog dataset using both of the warehouse connector's write methods.

    The first load stages through a temporary bucket and creates the tables without binary columns.
    The second appends the full tables directly, which adds those columns. Returns one row per write
    method (`way`) and table, with the `added` columns and the row count after the load. The session
    catalog acts as the warehouse here; see the README to configure a real one.
    """
    source = FolderSource(
        spark, data_dir, exports={name: name for name in REGISTRY_KEYS}
    )
    namespace = f"registry_{uuid.uuid4().hex}"
    base_dir = ScratchDir(spark, "catalog").path
    rows = []

    def load_registry(write_method: str, bucket: str | None, **overrides) -> None:
        dataset = CatalogDataset(
            spark,
            namespace,
            options=build_connector_options(bucket),
            location=f"{base_dir}/{namespace}",
        )
        report = replication.replicate_schema(
            spark, source, "registry", dataset, staging=bucket, **overrides
        )
        for outcome in report.outcomes:
            n_rows = dataset.table(outcome.table_name).read().count()
            rows.append(
                (
                    write_method,
                    outcome.table_name,
                    outcome.result.action,
                    ",".join(outcome.result.added),
                    n_rows,
                )
            )

    try:
        load_registry("bucket", f"{base_dir}/bucket", drop_types=["binary"])
        load_registry("direct", None, mode="append")
    finally:
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
    return create_local_df(
        spark,
        rows,
        "way string, table_name string, action string, added string, n_rows bigint",
    )


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stale replica of the permits table that has a different schema.

    The old replica stays readable until the new one is complete, and the write is verified. Returns
    the new replica, with top-level decimals as 32-bit floats and binary and map columns rendered as text.
    """
    target = create_temp_dataset(spark).table("permits")
    prior_df, permits_df = read_tables(spark, data_dir, "permits_prior", "permits")
    target.overwrite(prior_df)
    replication.copy_table(permits_df, target)
    entries_expr = "transform(sort_array(map_entries(attrs)), entry -> concat_ws('=', entry.key, entry.value))"
    display_exprs = {
        "seal": "hex(seal) AS seal_hex",
        "attrs": f"array_join({entries_expr}, ';') AS attrs_text",
    }
    replica_df = target.read()
    return replica_df.selectExpr(
        *(display_exprs.get(name, name) for name in replica_df.columns)
    )


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the prior permits with the current ones, keeping decimals exact, and aggregate the target by stage."""
    target = create_temp_dataset(spark).table("permits")
    for snapshot_df in read_tables(spark, data_dir, "permits_prior", "permits"):
        write_table(snapshot_df, target)
    return (
        target.read()
        .groupBy("stage")
        .agg(count("*").alias("n_rows"), F.sum("fee").alias("total_fee"))
    )


def write_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current permits to the prior ones with schema evolution (one column added, one dropped).

    Returns the rows of both snapshots. The target keeps every column, and a column missing from a
    snapshot is null in that snapshot's rows.
    """
    target = create_temp_dataset(spark).table("permits")
    for snapshot_df in read_tables(spark, data_dir, "permits_prior", "permits"):
        replication.copy_table(snapshot_df, target, CopySettings(mode="append"))
    return target.read().select(
        "permit_id", "holder", "stage", "changed_at", "fee", "desk_code", "channel"
    )


def size_based_repartition(
    spark: SparkSession, data_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Write the issue feed as one file per `chunk_bytes` of payload, and count the rows in each.

    Evenly sized chunks keep each request below the warehouse's size limit, regardless of skew across
    projects. A feed with no payload produces no chunks.
    """
    feed_df = read_table(spark, data_dir, "issue_feed")
    target = create_temp_dataset(spark).table("issue_feed")
    size_bytes = measure_size(feed_df.select("payload")).first().size_bytes
    n_chunks = chunk_count(size_bytes, chunk_bytes) or 0
    settings = WriteSettings(piece_bytes=chunk_bytes, confirmation=None)
    write_table(feed_df, target, settings, size_bytes)
    file_counts_df = target.read().groupBy("_metadata.file_name").count()
    # Each chunk is written to a file named like piece-7-...; empty chunks have no file.
    chunk_counts_df = file_counts_df.selectExpr(
        "int(split_part(file_name, '-', 2)) AS piece", "count"
    )
    all_chunks_df = (
        spark.range(n_chunks)
        .selectExpr("int(id) AS piece")
        .join(chunk_counts_df, "piece", "left")
    )
    return all_chunks_df.selectExpr(
        "piece", f"{size_bytes}L AS size_bytes", "coalesce(count, 0) AS n_rows"
    )


def table_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the permits changed since the prior snapshot's high-water mark into that snapshot by key.

    Returns the full target table. Changed rows are replaced entirely and decimals stay exact.
    Deletes, and updates without a later `changed_at`, are not detected.
    """
    target = create_temp_dataset(spark).table("permits")
    prior_df, permits_df = read_tables(spark, data_dir, "permits_prior", "permits")
    target.overwrite(prior_df)
    sync_table(permits_df, target, keys=["permit_id"], update_column="changed_at")
    aligned_df = union_by_name([target.read(), permits_df.limit(0)])
    return aligned_df.select(
        "permit_id", "holder", "stage", "changed_at", "fee", "desk_code", "channel"
    )


def table_deletion_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to the prior permits snapshot and return the remaining rows."""
    target = create_temp_dataset(spark).table("permits")
    prior_df, permits_df = read_tables(spark, data_dir, "permits_prior", "permits")
    target.overwrite(prior_df)
    propagate_deletes(permits_df, target, keys=["permit_id"])
    return target.read().select(
        "permit_id", "holder", "stage", "changed_at", "fee", "desk_code"
    )


def source_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fee ledger in up to eight balanced range partitions of the skewed permit_id column.

    Each row is returned once, unchanged, with its partition number in `piece`. Partition bounds are
    quantiles of the source, so gaps between keys do not produce empty partitions.
    """
    ledger_df = open_source(spark, data_dir).read_ranges(
        "registry", "fee_entries", split_column="permit_id", pieces=8
    )
    return ledger_df.selectExpr(
        *(
            "hex(voucher) AS voucher_hex" if name == "voucher" else name
            for name in ledger_df.columns
        )
    )


def source_query_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fee totals per office and month with a pushdown query instead of reading the whole ledger."""
    return open_source(spark, data_dir).query(MONTHLY_FEES_QUERY)


def decimal_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fee ledger's decimal columns to 32-bit floats, as they are stored in a replica."""
    ledger_df = columns.cast_decimals(read_table(spark, data_dir, "fee_entries"))
    return ledger_df.select("entry_id", "receipt_no", "amount", "tax_rate")


def drop_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the binary, array and map columns from the permits, for a target with a flat schema."""
    return columns.drop_columns_by_type(
        read_table(spark, data_dir, "permits"), ["binary", "array", "map"]
    )


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two permits snapshots, whose schemas differ, by column name and return their change timestamps."""
    combined_df = union_by_name(
        read_tables(spark, data_dir, "permits_prior", "permits")
    )
    return combined_df.select("permit_id", "changed_at", "desk_code", "channel")
