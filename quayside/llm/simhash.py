"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

A tile contains distinct fingerprints with the same popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so tiles are only paired if their
popcounts are within the radius. A task compares all pairs across two tiles using XOR and popcount.

That alone prunes about half of all pairs. To keep the work proportional to the corpus size,
fingerprints are also bucketed. The 64 bits are split into radius + 1 blocks, so two fingerprints
within the radius match in at least one block. Each bucket contains the fingerprints that share the
low bits of one block, so bucketing introduces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sequence,
    struct,
)

from quayside.llm.tables import (
    hold,
    hold_and_measure,
    row_key,
    unique_column_name,
    to_utf8_bytes,
)
from quayside.operators.graphs import find_component_leaders
from quayside.operators.keyed import find_hot_keys, join_salted
from quayside.session import get_shuffle_partitions

# Number of pairs a task compares at once, sized to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 16
# A task reduces its buffered edges to a spanning forest whenever it has this many.
_EDGES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Only `shingle_words`, `radius` and `seed` affect the result.

    `tile_size` and `shelf_size` tune performance: they set the target number of fingerprints per
    tile and per bucket.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 8192
    shelf_size: int = 16384

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "A shingle needs a word at least, and the radius must be from 0 to 63"
            )


def _compute_fingerprint(text: bytes, settings: SimHashSettings) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(settings.shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed)),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text_col: str, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Text is split on
    ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms a
    single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(text.as_py(), settings) for text in texts
                ),
                "<i8",
            )
        )

    return simhash(to_utf8_bytes(text_col))


def _bucket_fingerprints(
    fingerprints_df: DataFrame, n_fingerprints: int, settings: SimHashSettings
) -> DataFrame:
    """Emit one row per fingerprint and block, keyed by `rack`: the bucket ID followed by a 7-bit popcount."""
    block_bits = 64 // (settings.radius + 1)
    bucket_bits = min(
        block_bits,
        48,
        max(1, math.ceil(math.log2(max(1, n_fingerprints) / settings.shelf_size))),
    )
    bucket_exprs = (
        f"{block << bucket_bits}L + (shiftrightunsigned(fingerprint, {block * block_bits}) & {(1 << bucket_bits) - 1}L)"
        for block in range(settings.radius + 1)
    )
    keys_sql = ", ".join(
        f"shiftleft({bucket_expr}, 7) + bit_count(fingerprint)"
        for bucket_expr in bucket_exprs
    )
    return fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({keys_sql})) AS rack"
    )


def _candidate_tile_pairs(
    bucketed_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the (`lower`, `upper`) tile pairs that share a bucket and have popcounts within the radius.

    The number of tiles per `rack` grows with its row count, so a large cluster of near-duplicates is
    spread across many tasks.
    """
    key_counts_df = hold(bucketed_df.groupBy("rack").agg(count("*").alias("n_rows")))
    n_tiles = ceil(col("n_rows") / settings.tile_size)
    tiles_df = hold(
        join_salted(bucketed_df, key_counts_df, "rack", "fingerprint")
        .groupBy("rack", pmod(F.hash("fingerprint"), n_tiles).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    candidates_df = (
        tiles_df.selectExpr("rack AS own_rack", "tile AS own_tile", "members AS lower")
        .withColumn(
            "rack", explode(sequence("own_rack", col("own_rack") + settings.radius))
        )
        .join(key_counts_df, "rack")
        .withColumn(
            "tile",
            explode(sequence(expr("if(rack = own_rack, own_tile, 0)"), n_tiles - 1)),
        )
    )
    # Tiles are expensive to compare relative to their size in bytes, so Spark must not coalesce these partitions.
    partitioned_df = candidates_df.repartition(
        get_shuffle_partitions(bucketed_df.sparkSession), "rack", "tile"
    )
    return partitioned_df.join(tiles_df, ["rack", "tile"]).selectExpr(
        "lower", "members AS upper"
    )


def _find_pairs_within_radius(
    lower: np.ndarray, upper: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs across two tiles with Hamming distance at most `radius`, as arrays of shape (2, n)."""
    step = max(1, _PAIRS_PER_BATCH // len(upper))
    for start in range(0, len(lower), step):
        matches = np.flatnonzero(
            np.bitwise_count(lower[start : start + step, None] ^ upper) <= radius
        )
        if len(matches):
            yield np.stack(
                (lower[start + matches // len(upper)], upper[matches % len(upper)])
            )


def _spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce `pairs` to at most one edge per fingerprint, preserving the connected components."""
    nodes, edges = np.unique(pairs.view(np.int64), return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _links(tile_pairs_df: DataFrame, radius: int) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, n_buffered = [], 0
        for batch in batches:
            for pair in zip(batch["lower"], batch["upper"]):
                for edges in _find_pairs_within_radius(
                    *(tile.values.to_numpy().view(np.uint64) for tile in pair), radius
                ):
                    edge_buffer.append(edges)
                    n_buffered += edges.shape[1]
                    if n_buffered >= _EDGES_PER_BATCH:
                        yield _spanning_edges(np.hstack(edge_buffer))
                        edge_buffer, n_buffered = [], 0
        if edge_buffer:
            yield _spanning_edges(np.hstack(edge_buffer))

    return tile_pairs_df.mapInArrow(compare_tiles, "source long, target long")


def _cluster_fingerprints(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each distinct `fingerprint` with its `n_rows`, minimum `rank` and connected component `leader`."""
    distinct_df, metrics = hold_and_measure(
        df.groupBy("fingerprint").agg(
            count("*").alias("n_rows"), F.min("rank").alias("rank")
        ),
        n_fingerprints=count("*"),
    )
    bucketed_df = _bucket_fingerprints(distinct_df, metrics["n_fingerprints"], settings)
    leaders_df = find_component_leaders(
        _links(_candidate_tile_pairs(bucketed_df, settings), settings.radius)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(leaders_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each row of `docs`, including duplicate rows.

    Fingerprints within Hamming distance `settings.radius` are connected. `component_id` is the minimum
    `doc_id` in the connected component; it is null only if all of the component's IDs are null. Null
    texts and texts without words all belong to the same component.
    """
    fingerprints_df = hold(
        docs.select("doc_id", fingerprint("text", settings).alias("fingerprint"))
    )
    clusters_df = hold(
        _cluster_fingerprints(
            fingerprints_df.withColumn("rank", col("doc_id")), settings
        )
    )
    components_df = hold(
        clusters_df.groupBy("leader").agg(
            count("*").alias("n_rows"), F.min("rank").alias("component_id")
        )
    )
    labeled_df = join_salted(
        clusters_df.select("fingerprint", "leader"),
        components_df,
        "leader",
        "fingerprint",
    )
    joined_df = join_salted(
        fingerprints_df,
        labeled_df,
        "fingerprint",
        "doc_id",
        hot=find_hot_keys(clusters_df, "fingerprint"),
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls sorted last. Ties are broken by row hash.
    """
    key = row_key(docs.columns)
    key_col = unique_column_name(docs, "keeper")
    rank = struct(col("doc_id").isNull().alias("nameless"), key.alias("key"))
    clusters_df = _cluster_fingerprints(
        docs.select(
            rank.alias("rank"), fingerprint("text", settings).alias("fingerprint")
        ),
        settings,
    )
    retained_keys_df = hold(
        clusters_df.groupBy("leader")
        .agg(F.min("rank")["key"].alias(key_col))
        .select(key_col)
    )
    # After an inner join, unlike a semi join, Spark knows that duplicate rows are already in the same partition.
    return (
        docs.withColumn(key_col, key)
        .join(retained_keys_df.hint("merge"), key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
