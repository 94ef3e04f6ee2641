"""Minimum covariance determinant (MCD) estimation for many groups at once, using only built-in DataFrame functions.

A group's estimate is the mean and covariance of the half of its points with the smallest covariance
determinant. It is found by concentration steps, or C-steps (Rousseeuw and Van Driessen, "A Fast
Algorithm for the Minimum Covariance Determinant Estimator"), and then reweighted. The first run starts
from the median. In case it converges on a cluster of outliers, a second run starts from the
excluded half, and the result with the smaller determinant is used.

Each step is one aggregation over all points. It sums their moments in narrow distance buckets, so a
group of any size is reduced to a few hundred rows before its nearest half is selected.

Each feature must be scaled by its smallest meaningful spread. Every covariance matrix is regularised
by adding the identity, so it stays invertible even when most of a group has the same value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    row_number,
)

from quayside.llm.tables import hold_and_measure
from quayside.operators.keyed import join_salted

# A six-dimensional estimate takes under 400 bytes, so this limit keeps the broadcast below 40 MB.
MAX_BROADCAST_ESTIMATES = 100_000

# Squared-distance buckets are about 6% wide.
_BANDS_PER_E = 16
_NEAREST_BAND = 0.01
# Reweighting keeps the points within this quantile of the raw estimate.
_REWEIGHTED_SHARE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    if value <= 0:
        return 0.0
    log_terms = (
        (dof / 2 + k) * math.log(value / 2) - value / 2 - math.lgamma(dof / 2 + k + 1)
        for k in range(400)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Estimates:
    """A materialised `table` with each pool's means `m0`..., Cholesky factor `l0_0`... and `log_det`."""

    table: DataFrame
    axes: Sequence[str]
    n_pools: int
    greatest_gain: float

    @classmethod
    def from_moments(cls, moments: DataFrame, feature_cols: Sequence[str]) -> Estimates:
        """Build estimates from `n_rows`, the means, the covariances `c0_0`... and the previous log determinant `earlier`."""
        columns = [f"m{i}" for i in range(len(feature_cols))]
        for i in range(len(feature_cols)):
            for j in range(i + 1):
                residual = " - ".join(
                    [f"c{j}_{i}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
                )
                columns.append(
                    f"sqrt(1 + {residual}) AS l{i}_{i}"
                    if i == j
                    else f"({residual}) / l{j}_{j} AS l{i}_{j}"
                )
        log_determinant = " + ".join(
            f"2 * ln(l{i}_{i})" for i in range(len(feature_cols))
        )
        table, metrics = hold_and_measure(
            moments.selectExpr(
                "pool", "n_rows", "earlier", *columns, f"{log_determinant} AS log_det"
            ),
            n_pools=count("*"),
            gain=F.max(col("earlier") - col("log_det")),
        )
        return cls(table, feature_cols, metrics["n_pools"], metrics["gain"] or 0.0)

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Join `points` to the estimate of their `pool`, and add the squared Mahalanobis `distance`."""
        if self.n_pools <= MAX_BROADCAST_ESTIMATES:
            joined = points.join(broadcast(self.table), "pool", "left")
        else:
            joined = join_salted(points, self.table, "pool", "id", "left")
        whitened = (
            f"({' - '.join([feature, f'm{i}', *(f'l{i}_{k} * z{k}' for k in range(i))])}) / l{i}_{i} AS z{i}"
            for i, feature in enumerate(self.axes)
        )
        distance = " + ".join(f"z{i} * z{i}" for i in range(len(self.axes)))
        return joined.selectExpr(
            *points.columns, "log_det", *whitened, f"{distance} AS distance"
        )

    def refit(self, points: DataFrame, weight: Column, share: float) -> Estimates:
        """Refit with `weight` applied to each bucket (`band`) of `n` points. `share` is the approximate fraction retained."""
        dims = range(len(self.axes))
        pairs = list(combinations_with_replacement(dims, 2))
        terms = {f"m{i}": self.axes[i] for i in dims}
        terms |= {f"s{i}_{j}": f"{self.axes[i]} * {self.axes[j]}" for i, j in pairs}
        buckets = (
            self.with_distance(points)
            .groupBy("pool", "log_det", _distance_bucket(col("distance")).alias("band"))
            .agg(
                count("*").alias("n"),
                *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
            )
        )
        moments = (
            buckets.withColumn("weight", weight)
            .groupBy("pool", col("log_det").alias("earlier"))
            .agg(
                F.sum("n").alias("n_rows"),
                *(
                    expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                    for name in terms
                ),
            )
        )
        # Correct for the variance lost by truncating a normal distribution to its nearest points.
        consistency_factor = share / chi_square_cdf(
            chi_square_quantile(share, len(dims)), len(dims) + 2
        )
        covariances = (
            f"{consistency_factor}D * (s{i}_{j} - m{i} * m{j}) AS c{i}_{j}"
            for i, j in pairs
        )
        return Estimates.from_moments(moments.selectExpr("*", *covariances), self.axes)


def _distance_bucket(distance: Column) -> Column:
    return floor(_BANDS_PER_E * ln(distance + _NEAREST_BAND))


def _initial_median_estimates(
    points: DataFrame, feature_cols: Sequence[str]
) -> Estimates:
    """Initialise each pool at its median with identity covariance. Rounding bounds the size of the median's histogram."""
    medians = (
        expr(f"median(round({feature}, 1)) AS m{i}")
        for i, feature in enumerate(feature_cols)
    )
    zero_covariances = (
        f"0D AS c{i}_{j}"
        for i, j in combinations_with_replacement(range(len(feature_cols)), 2)
    )
    pools = points.groupBy("pool").agg(count("*").alias("n_rows"), *medians)
    return Estimates.from_moments(
        pools.selectExpr("*", "double('inf') AS earlier", *zero_covariances),
        feature_cols,
    )


def _first_half_weight(order: Column, n_features: int) -> Column:
    """Return the fraction of a bucket that falls in its pool's first half. Fractional weights avoid tie-breaking."""
    pool_window = Window.partitionBy("pool")
    support_size = floor((F.sum("n").over(pool_window) + n_features + 1) / 2)
    n_preceding = F.sum("n").over(pool_window.orderBy(order)) - col("n")
    return greatest(lit(0.0), least(lit(1.0), (support_size - n_preceding) / col("n")))


def fit(
    points: DataFrame,
    feature_cols: Sequence[str],
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> Estimates:
    """Fit one MCD estimate per `pool`. `points` must also have an `id` and finite values in `feature_cols`.

    The C-steps stop when no log determinant decreases by more than `tolerance`.
    """
    near_weight, far_weight = (
        _first_half_weight(order, len(feature_cols))
        for order in (asc("band"), desc("band"))
    )

    def run_c_steps(estimates: Estimates) -> Estimates:
        for _ in range(max_steps):
            estimates = estimates.refit(points, near_weight, share=0.5)
            if estimates.greatest_gain <= tolerance:
                break
        return estimates

    first_fit = run_c_steps(_initial_median_estimates(points, feature_cols))
    second_fit = run_c_steps(first_fit.refit(points, far_weight, share=0.5))
    rank = row_number().over(Window.partitionBy("pool").orderBy("log_det"))
    best_fit = replace(
        first_fit,
        table=first_fit.table.union(second_fit.table)
        .withColumn("place", rank)
        .filter("place = 1"),
    )
    is_inlier = col("band") <= _distance_bucket(
        lit(chi_square_quantile(_REWEIGHTED_SHARE, len(feature_cols)))
    )
    return best_fit.refit(points, is_inlier.cast("double"), _REWEIGHTED_SHARE)
