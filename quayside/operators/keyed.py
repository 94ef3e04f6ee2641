"""Per-key joins, aggregations and deduplication that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from quayside.functions.names import spark_identifier
from quayside.scratch import ScratchDir
from quayside.session import get_shuffle_partitions

# Limits that keep a broadcast under 100 MB: a count for integer keys, and both rows and bytes for lookup tables.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

# Number of salt buckets per key in a salted join.
_N_SALTS = 256


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by` (nulls lowest), plus per-key `aggregates`.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    value_cols = ", ".join(
        spark_identifier(name) for name in rows.columns if name not in keys
    )
    latest = expr(
        f"max_by(struct({value_cols}), struct({', '.join(map(spark_identifier, order_by))})) AS _latest"
    )
    grouped = rows.groupBy(*map(spark_identifier, keys)).agg(latest, *aggregates)
    columns = (
        "_latest.*" if name == "_latest" else spark_identifier(name)
        for name in grouped.columns
    )
    return grouped.selectExpr(*columns)


def deduplicate_by_key(
    rows: DataFrame, key: str, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Deduplicate wide rows read from storage, assuming rows with the same integer `key` are identical.

    Duplicate keys are found by scanning only the key column. If there are few enough to broadcast,
    only their rows are shuffled, and all other rows stay in their input partitions.
    """
    duplicate_keys, metrics = ScratchDir(
        rows.sparkSession, "repeated"
    ).hold_and_measure(
        rows.groupBy(key).count().filter("count > 1").select(key),
        count("*").alias("n_keys"),
    )
    if metrics["n_keys"] > max_broadcast_keys:
        return rows.dropDuplicates([key])
    unique_df, duplicates_df = (
        rows.join(broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates([key])).select(
        *map(spark_identifier, rows.columns)
    )


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, assuming rows with the same `keys` are identical.

    Spark's streaming deduplication shuffles every duplicate, so most are dropped map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(keys))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `rows` to a lookup table on low-cardinality, possibly skewed keys, such as the project key.

    `lookup` is materialized to measure its size. If small enough, it is broadcast to avoid shuffling `rows`.
    Otherwise, rows are salted by their integer columns and partition ID, which are stable across task retries.
    """
    size_aggs = expr("count(*) AS n_rows"), expr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS n_bytes"
    )
    lookup, metrics = ScratchDir(rows.sparkSession, "lookup").hold_and_measure(
        lookup, *size_aggs
    )
    if metrics["n_rows"] <= max_rows and metrics["n_bytes"] <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    int_cols = (
        spark_identifier(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    )
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *int_cols), _N_SALTS).cast("int")
    )
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_N_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return keys larger than half an average shuffle partition, with the `n_salts` needed to fit that size.

    `counts` is a materialized table of `n_rows` per key. There are always fewer than twice as many hot
    keys as shuffle partitions.
    """
    total_rows = counts.agg(F.sum("n_rows")).first()[0] or 0
    threshold = max(
        1, math.ceil(total_rows / (2 * get_shuffle_partitions(counts.sparkSession)))
    )
    return counts.filter(col("n_rows") > threshold).select(
        key, ceil(col("n_rows") / threshold).alias("n_salts")
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table of any size with one row per `key`, using salting to handle skew.

    Rows with `hot` keys are salted by their `salt_by` column. By default, the hot keys come from
    running `find_hot_keys` on `lookup`.
    """
    hot = broadcast(
        (find_hot_keys(lookup, key) if hot is None else hot).toDF(key, "n_salts")
    )
    n_salts = coalesce("n_salts", lit(1))
    salted_df = rows.join(hot, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated_df = lookup.join(hot, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt", "n_salts")


def join_per_key(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per key, allowing AQE to split skewed partitions.

    Spark optimizes a skewed join only when it shuffles both sides for that join. Adding a derived
    join key prevents it from reusing the aggregate's partitioning.
    """
    left, right = (
        df.withColumn("_hash", F.hash(*keys)) for df in (rows, aggregated_df)
    )
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def with_name_collision_count(
    rows: DataFrame, name_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `n_sharing`, the number of rows in the same `scope` with the same `name_col` value, ignoring case."""
    keys = [*scope, "_folded"]
    normalized = rows.withColumn("_folded", lower(name_col))
    collisions = (
        normalized.groupBy(*keys)
        .agg(count("*").alias("n_sharing"))
        .filter("n_sharing > 1")
    )
    return join_per_key(normalized, collisions, keys, "left").selectExpr(
        *rows.columns, "coalesce(n_sharing, 1) AS n_sharing"
    )
