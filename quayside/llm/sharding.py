"""Deterministically shuffle a table into equally sized shards using only built-in DataFrame functions.

Rows are numbered in ID order. A keyed Feistel network permutes the row numbers, and dividing the
permuted number by the shard count gives the shard (remainder) and slot (quotient). The permutation
needs no lookup table and is invertible, so a data loader can compute which row is in any slot.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    get,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quayside.llm.tables import content_hash, let, unique_column_name
from quayside.session import get_shuffle_partitions

_MIN_KEY = -(2**63)
_MAX_SKETCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers 0 to `size` - 1, determined by `seed`.

    The network operates on two-digit numbers in base `side`, which is ceil(sqrt(`size`)). An
    out-of-range result is fed back through the network until it is in range. This is cycle walking;
    see Black and Rogaway, "Ciphers with Arbitrary Finite Domains".
    """

    size: int
    seed: int = 0
    n_layers: int = 8

    @property
    def side(self) -> int:
        return math.isqrt(max(1, self.size) - 1) + 1

    def apply(self, number: Column) -> Column:
        return self._walk(number, lambda value: self._network(value, forward=True))

    def invert(self, number: Column) -> Column:
        return self._walk(number, lambda value: self._network(value, forward=False))

    def _network(self, number: Column, forward: bool) -> Column:
        def make_pair(left: Column, right: Column) -> Column:
            return struct(left.alias("left"), right.alias("right"))

        def apply_round(halves: Column, round_index: Column) -> Column:
            def round_function(half: Column) -> Column:
                return pmod(
                    xxhash64(lit(self.seed).cast("long"), round_index, half), self.side
                )

            if forward:
                return make_pair(
                    halves.right,
                    pmod(halves.left + round_function(halves.right), self.side),
                )
            return make_pair(
                pmod(halves.right - round_function(halves.left), self.side), halves.left
            )

        rounds = sequence(lit(1), lit(self.n_layers))
        initial_halves = make_pair(
            call_function("div", number, lit(self.side)), number % self.side
        )
        return aggregate(
            rounds if forward else reverse(rounds),
            initial_halves,
            apply_round,
            lambda acc: acc.left * self.side + acc.right,
        )

    def _walk(self, number: Column, permute: Callable[[Column], Column]) -> Column:
        # Cycle walking visits each out-of-range value at most once, so this many extra steps always suffice.
        steps = array_repeat(lit(0), self.side**2 - self.size)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        return let(
            permute(number.cast("long")),
            lambda first: when(first < self.size, first).otherwise(
                aggregate(steps, first, permute_if_out_of_range)
            ),
        )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to Spark as a single JSON string, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def _count_bounds(
    bounds: Sequence[int], predicate: Callable[[Column], Column]
) -> Column:
    """Count the sorted `bounds` that satisfy `predicate` using binary search. Matches must form a prefix."""
    strides = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            predicate(
                get(_long_array_literal(bounds), (count + stride - 1).cast("int"))
            ),
            count + stride,
        ).otherwise(count)

    return aggregate(_long_array_literal(strides), lit(0).cast("long"), advance)


def _range_id(key: Column, tiebreaker: Column, bounds: Sequence[int]) -> Column:
    """Return a row's range partition ID, which is non-decreasing in (`key`, `tiebreaker`).

    A key that appears several times in `bounds` is spread across the corresponding ranges.
    """
    first_range = _count_bounds(bounds, lambda bound: bound < key)
    if len(set(bounds)) == len(bounds):
        return first_range.cast("int")
    n_ranges = _count_bounds(bounds, lambda bound: bound <= key) - first_range + 1
    return (
        first_range + shiftright((shiftright(tiebreaker, 32) + 2**31) * n_ranges, 32)
    ).cast("int")


def add_row_numbers(
    df: DataFrame, output_col: str, key: str = "doc_id"
) -> tuple[DataFrame, int]:
    """Return `df` with zero-based row numbers ordered by the integer `key`, and the total row count.

    Rows are counted per key range, then each range is numbered in parallel from its offset. The range
    boundaries come from approximate quantiles, but the row numbers do not depend on them.
    """
    n_ranges = max(2, get_shuffle_partitions(df.sparkSession))
    sort_keys = coalesce(col(key).cast("long"), lit(_MIN_KEY)), content_hash(df.columns)
    sketch = kll_sketch_agg_bigint(sort_keys[0], min(_MAX_SKETCH_SIZE, 20 * n_ranges))
    fractions = from_json(
        lit(json.dumps([i / n_ranges for i in range(1, n_ranges)])), "array<double>"
    )
    bounds = df.agg(
        when(F.count("*") > 0, kll_sketch_get_quantile_bigint(sketch, fractions))
    ).first()[0]
    ranged_df = df.withColumn(output_col, _range_id(*sort_keys, bounds or ()))
    counts = dict(ranged_df.groupBy(output_col).count().collect())
    *offsets, total = accumulate((counts.get(i, 0) for i in range(n_ranges)), initial=0)
    local_row_number = row_number().over(
        Window.partitionBy(output_col).orderBy(*sort_keys)
    )
    partitioned_df = ranged_df.repartitionById(n_ranges, col(output_col))
    return (
        partitioned_df.withColumn(
            output_col,
            get(_long_array_literal(offsets), col(output_col)) + local_row_number - 1,
        ),
        total,
    )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot`, a consecutive zero-based index within each shard.

    Shard sizes differ by at most one row. The result depends only on the data and the seed, not on
    the input partitioning. Null keys sort first, ties are broken by a hash of all columns, and each
    duplicate row gets its own slot. Identical texts are distributed like any other rows. The data
    is shuffled once.
    """
    if n_shards < 1:
        raise ValueError("There must be a shard at least")
    position_col = unique_column_name(df, "place")
    numbered_df, n_rows = add_row_numbers(df, position_col, key)
    permuted_df = numbered_df.withColumn(
        position_col, FeistelPermutation(n_rows, seed).apply(col(position_col))
    )
    columns = {
        "shard": expr(f"int({position_col} % {n_shards})"),
        "slot": expr(f"{position_col} div {n_shards}"),
    }
    return permuted_df.withColumns(columns).drop(position_col)


def write_shards(
    sharded_df: DataFrame, path: str, slots_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, with one Parquet file per `shard` and `part`.

    Part p starts at slot p * `slots_per_file` and is sorted by slot. Splitting shards into parts means
    no task has to write an entire shard.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot div {slots_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
