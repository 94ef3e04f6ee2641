"""Skew-tolerant row numbers and lag/lead values within groups.

A window partitioned by key sorts all rows of that key in one task. Here the rows are first range
partitioned into evenly sized slices, so a large group spans many tasks. The window runs within each
slice, and the results are then adjusted for groups that cross slice boundaries (at most two per slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from quayside.scratch import materialize


def _get_slice_boundaries(partitioned_df: DataFrame) -> DataFrame:
    """Return the row offset, group size and cross-slice lag/lead values for each slice's first and last group."""
    boundary_groups_df = partitioned_df.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_ends")
    )
    boundary_groups_df = boundary_groups_df.select(
        "_slice", explode("_ends").alias("_group")
    )
    group_stats_df = (
        partitioned_df.join(
            broadcast(boundary_groups_df), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(
            count("*").alias("_length"),
            min_by("_carried", "_order").alias("_first"),
            max_by("_carried", "_order").alias("_last"),
        )
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    return group_stats_df.select(
        "_slice",
        "_group",
        (F.sum("_length").over(cross_slice_window) - col("_length")).alias(
            "_rows_before"
        ),
        F.sum("_length").over(Window.partitionBy("_group")).alias("_rows_in_all"),
        lag("_last").over(cross_slice_window).alias("_before"),
        lead("_first").over(cross_slice_window).alias("_after"),
    )


def add_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add row number, group size and lag/lead columns for each group of `keys`, sorted by `order_by`.

    `sequence_no` runs from 1 to `group_size`. `previous` and `next` are structs of the adjacent
    rows' `order_by` and `carry` columns, null at group boundaries. Tied rows go to the same
    partition, so `order_by` should be nearly unique within a group. `slices` is the number of range
    partitions, chosen by Spark if omitted. Both broadcasts hold at most two rows per partition.
    """
    repartitioned_df = df.repartitionByRange(
        *([slices] if slices else []), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the partitions to keep them stable when reused.
    sliced_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    ).withColumns(
        {
            "_group": struct(*keys),
            "_order": struct(*order_by),
            "_carried": struct(*order_by, *carry),
        }
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_window = slice_window.orderBy(*order_by)
    return sliced_df.join(
        broadcast(_get_slice_boundaries(sliced_df)), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        (row_number().over(ordered_window) + coalesce("_rows_before", lit(0))).alias(
            "sequence_no"
        ),
        coalesce("_rows_in_all", count("*").over(slice_window)).alias("group_size"),
        coalesce(lag("_carried").over(ordered_window), "_before").alias("previous"),
        coalesce(lead("_carried").over(ordered_window), "_after").alias("next"),
    )
