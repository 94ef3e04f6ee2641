"""High-water marks for incremental syncs. The cursor is derived from the target on each run, not stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StringType, StructType, TimestampType

from quayside.functions.names import column
from quayside.functions.times import (
    UTC_TEXT_PATTERN,
    floor_to_minute,
    to_utc_ntz,
    parse_tracker_time,
)
from quayside.operators.keyed import join_lookup
from quayside.operators.schemas import fields_by_name


def update_time(schema: StructType, update_column: str) -> Column:
    """Convert a timestamp or string `update_column` to a UTC timestamp, or return null if it is missing."""
    field = fields_by_name(schema).get(update_column.lower())
    if field is None:
        return lit(None).cast("timestamp_ntz")
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        return to_utc_ntz(value)
    if isinstance(field.dataType, StringType):
        already_utc = when(
            value.rlike(rf"\A{UTC_TEXT_PATTERN}\z"), value.cast("timestamp_ntz")
        )
        return coalesce(parse_tracker_time(value), already_utc)
    return value.cast("timestamp_ntz")


def high_water_marks(
    target_df: DataFrame, update_column: str, by: Sequence[str] = ("project_key",)
) -> DataFrame:
    """Return each group's latest update time (`last_update`) and that time floored to the minute (`cursor`).

    Tracker searches have minute granularity, so up to a minute of data is fetched again. This is
    safe because rows are upserted by key.
    """
    watermarks = target_df.groupBy(*by).agg(
        F.max(update_time(target_df.schema, update_column)).alias("last_update")
    )
    return watermarks.withColumn("cursor", floor_to_minute(col("last_update")))


def is_after_cursor(updated_at: Column) -> Column:
    """Return whether a row should be synced: `cursor` is null, or `updated_at` is strictly later."""
    return isnull("cursor") | coalesce(updated_at > col("cursor"), lit(False))


def with_cursor(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the `cursor` of each row's project, or null if the project has none."""
    return join_lookup(df, watermarks.select("project_key", "cursor"), ["project_key"])


def updated_since(issues: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the issues that an incremental sync from these high-water marks would load."""
    return (
        with_cursor(issues, watermarks)
        .filter(is_after_cursor(col("updated")))
        .drop("cursor")
    )
