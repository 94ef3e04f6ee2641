"""Split a table into key ranges of roughly equal row count for parallel reads.

Equal-width ranges are unbalanced for sparse or skewed keys, so the boundaries are approximate quantiles.
Each boundary is the inclusive upper bound of its range, and the last range has no upper bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import IntegralType

from quayside.functions.names import column

# A quantile sketch of this size has a rank error of about 0.1%.
_SKETCH_SIZE = 4_000


def compute_range_boundaries(df: DataFrame, key: str, pieces: int) -> list[Any]:
    """Return up to `pieces` - 1 ascending boundaries that split a numeric or temporal column into non-empty ranges."""
    if pieces < 2:
        return []
    key_column = column(key)
    probabilities = [i / pieces for i in range(1, pieces)]
    if isinstance(df.select(key_column).schema[0].dataType, IntegralType):
        # percentile_approx converts to double, which loses precision for very large keys.
        sketch = kll_sketch_agg_bigint(key_column, _SKETCH_SIZE)
        quantiles_expr = when(
            count(key_column) > 0,
            kll_sketch_get_quantile_bigint(sketch, lit(probabilities)),
        )
    else:
        quantiles_expr = percentile_approx(key_column, probabilities)
    quantiles, min_key, max_key = df.agg(
        quantiles_expr, F.min(key_column), F.max(key_column)
    ).first()
    if min_key == max_key:
        return []
    # If nearly all rows have the maximum key, every quantile equals it, so fall back to the minimum.
    return sorted({boundary for boundary in quantiles if boundary < max_key}) or [
        min_key
    ]


def range_number(
    key: Column, boundaries: Sequence[Any], start_index: int = 0
) -> Column:
    """Return the index of the range containing `key`, using binary search. Nulls go to the first range."""
    if not boundaries:
        return lit(start_index)
    mid = len(boundaries) // 2
    upper_branch = range_number(key, boundaries[mid + 1 :], start_index + mid + 1)
    return when(key > boundaries[mid], upper_branch).otherwise(
        range_number(key, boundaries[:mid], start_index)
    )


def compute_balanced_ranges(df: DataFrame, key: str, pieces: int) -> DataFrame:
    """Return one row per range with `range_no`, its minimum and maximum key, and the exact row count `n_rows`."""
    key_column = column(key)
    range_index = range_number(key_column, compute_range_boundaries(df, key, pieces))
    return (
        df.withColumn("range_no", range_index)
        .groupBy("range_no")
        .agg(
            F.min(key_column).alias("low_id"),
            F.max(key_column).alias("high_id"),
            count("*").alias("n_rows"),
        )
    )
