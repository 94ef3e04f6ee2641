"""SparkSession helpers. Library functions use the caller's session and restore any settings they change."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Row limit for collecting metadata, such as dictionaries and table lists, to the driver.
MAX_METADATA_ROWS = 1_000_000


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings temporarily, restoring the previous values on exit."""
    current_values = {key: spark.conf.get(key, None) for key in settings}
    # Skip settings that already have the requested value, as another caller or thread may own them.
    previous_values = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    for key in previous_values:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep AQE from coalescing small shuffle partitions, for work that is expensive relative to its input size.

    Examples include parsing highly compressed JSON and writing many small tables.
    """
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
    )


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Cap the input split size at `max_bytes`, keeping the session's limit if it is already lower."""
    config_key = "spark.sql.files.maxPartitionBytes"
    current_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(config_key))
    return session_settings(
        spark, {config_key: str(max_bytes)} if current_bytes > max_bytes else {}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that Spark knows its size."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect job metadata, such as table names, to the driver. Raise rather than truncate above `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run one Spark job per item in the caller's job group, with at most `at_once` running concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
