"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
    xxhash64,
)

from quayside.functions.names import spark_identifier
from quayside.scratch import ScratchDir, rebalance_for_write
from quayside.session import session_settings

# This type survives a write/read round trip, so joins on a row key need no cast and can reuse the shuffle.
ROW_KEY_TYPE = "struct<doc_id: long, content: long>"

# Keeps a broadcast of row keys under 50 MB.
MAX_BROADCAST_KEYS = 300_000


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, mapping null to empty bytes."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row even if `body` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def content_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash over columns of any type, taking into account which columns are null."""
    values = [col(spark_identifier(name)) for name in columns]
    return xxhash64(
        *(part for value in values for part in (value.isNull(), value.cast("string")))
    )


def row_key(columns: Sequence[str]) -> Column:
    """Build a join key that identifies a row even if its `doc_id` is null or duplicated.

    Only rows with the same `doc_id` and the same values in `columns` share a key.
    """
    return struct("doc_id", content_hash(columns)).cast(ROW_KEY_TYPE)


def low_resource_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables shuffle file cleanup after each write and limits Arrow batch size."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    }
    return session_settings(spark, settings)


def hold_and_measure(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Write a narrow `df` to shared scratch storage to survive executor loss, computing `aggregates` in the same pass."""
    with low_resource_config(df.sparkSession):
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return ScratchDir(df.sparkSession, "corpus").hold_and_measure(
            rebalance_for_write(df), *agg_exprs
        )


def hold(df: DataFrame) -> DataFrame:
    """Write a narrow `df` to shared scratch storage to survive executor loss, and read it back."""
    with low_resource_config(df.sparkSession):
        return ScratchDir(df.sparkSession, "corpus").hold(rebalance_for_write(df))


def anti_join_by_row_key(
    docs: DataFrame, keys_df: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` over all columns appears in the single-column `keys_df`.

    The keys are counted first. Up to `max_broadcast_keys`, they are broadcast to avoid shuffling the text.
    """
    key_col = unique_column_name(docs, "unwanted")
    keys_df, metrics = hold_and_measure(keys_df.toDF(key_col), n_keys=count("*"))
    if metrics["n_keys"] <= max_broadcast_keys:
        keys_df = broadcast(keys_df)
    return docs.join(keys_df, row_key(docs.columns) == col(key_col), "left_anti")
