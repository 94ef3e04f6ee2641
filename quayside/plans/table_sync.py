"""Incrementally sync a replicated table by key, avoiding a full reload of the source table.

Targets in a transactional format are updated in place. Others are fully rewritten, unless nothing changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from quayside.functions.names import column
from quayside.operators.cursor import high_water_marks, update_time
from quayside.operators.schemas import union_by_name
from quayside.scratch import ScratchDir
from quayside.sinks.target import Target


def upsert(target: Target, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert `df` by key, replacing entire rows. `df` is read once, and the merge is skipped if it is empty."""
    if not target.exists():
        target.overwrite(df)
        return
    with ScratchDir(df.sparkSession, "changes") as scratch:
        changes, metrics = scratch.hold_and_measure(df, count("*").alias("n_rows"))
        if metrics["n_rows"]:
            target.merge(delete=changes.select(*map(column, keys)), insert=changes)


def sync_table(
    source_df: DataFrame, target: Target, keys: Sequence[str], update_column: str
) -> None:
    """Upsert source rows updated after the target's cursor, or run a full load if there is no cursor.

    Source deletes are not detected; use `propagate_deletes` to apply them. Changes that do not modify
    `update_column` are also missed; use `reports.replicas.diff_snapshots` to find them.
    """
    if not target.exists():
        target.overwrite(source_df)
        return
    cursor = high_water_marks(target.read(), update_column, by=()).first().cursor
    if cursor is None:
        target.overwrite(union_by_name([target.read().limit(0), source_df]))
        return
    # Pass the cursor as a literal to enable predicate pushdown to the source.
    is_changed = update_time(source_df.schema, update_column) > lit(
        cursor.isoformat()
    ).cast("timestamp_ntz")
    upsert(target, source_df.filter(is_changed), keys)


def propagate_deletes(
    source_df: DataFrame, target: Target, keys: Sequence[str]
) -> None:
    """Delete target rows whose key is no longer in the source. Only the source's key columns are read."""
    target_keys, source_keys = (
        df.select(*map(column, keys)) for df in (target.read(), source_df)
    )
    with ScratchDir(source_df.sparkSession, "deleted") as scratch:
        missing_keys = target_keys.join(source_keys, list(keys), "left_anti").dropna()
        deleted_keys, metrics = scratch.hold_and_measure(
            missing_keys, count("*").alias("n_rows")
        )
        if metrics["n_rows"]:
            target.merge(delete=deleted_keys)
