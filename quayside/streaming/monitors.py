"""Streaming aggregations over the issue feed. Each micro-batch upserts only the groups that it changed.

Records can arrive days late and must all be counted, so these streams have no watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.json_values import is_present
from quayside.functions.times import seconds_between
from quayside.operators.keyed import deduplicate_stream
from quayside.operators.members import with_fields_map
from quayside.operators.records import get_valid_versions
from quayside.plans.table_sync import upsert
from quayside.session import session_settings
from quayside.sinks.target import Target
from quayside.streaming.runner import start

LATE_HOURS = 24

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER
}


def _start_upsert_stream(
    summary_df: DataFrame,
    target: Target,
    keys: Sequence[str],
    checkpoint_dir: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    writer = summary_df.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda df, _: upsert(target, transform(df), keys)),
        checkpoint_dir,
        interval,
    )


def monitor_feed_health(
    feed: DataFrame,
    target: Target,
    checkpoint_dir: str,
    late_hours: int = LATE_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Track version counts and ingestion lag per project and UTC update date."""
    lag = seconds_between(col("updated"), col("fetched_at")).alias("lag")
    summary_df = (
        deduplicate_stream(
            get_valid_versions(feed).select("fetch_id", "project_key", "updated", lag),
            ["fetch_id"],
        )
        .groupBy("project_key", col("updated").cast("date").alias("update_day"))
        .agg(
            count("*").alias("n_versions"),
            count_if(col("lag") > late_hours * 3600).alias("n_late"),
            expr("bigint(max(lag) * 1000000) AS max_lag_micros"),
            F.max("updated").alias("last_update"),
        )
    )
    # Use RocksDB because deduplication keeps one state entry per fetch, which would outgrow the heap.
    with session_settings(feed.sparkSession, _ROCKSDB_STATE_CONF):
        return _start_upsert_stream(
            summary_df, target, ["project_key", "update_day"], checkpoint_dir, interval
        )


def monitor_fields(
    feed: DataFrame,
    fields: DataFrame,
    target: Target,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track, per project, when each populated field was first and last seen and whether it is in the dictionary."""
    known_fields_df = fields.selectExpr("id AS field_id", "true AS in_dictionary")
    summary_df = (
        with_fields_map(feed)
        .select(
            "project_key", "fetched_at", explode("fields").alias("field_id", "value")
        )
        .filter(is_present(col("value")))
        .groupBy("project_key", "field_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )

    def flag_known(df: DataFrame) -> DataFrame:
        return (
            df.join(known_fields_df, "field_id", "left")
            .select(*summary_df.columns, "in_dictionary")
            .fillna(False)
        )

    return _start_upsert_stream(
        summary_df,
        target,
        ["project_key", "field_id"],
        checkpoint_dir,
        interval,
        flag_known,
    )
