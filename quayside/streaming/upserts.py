"""Streaming upserts into the type tables from issue records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.dictionaries import filter_by_projects
from quayside.operators.records import (
    ISSUE_KEY,
    VERSION_ORDER,
    validate_records,
    get_latest_and_rejected,
)
from quayside.plans.issue_sync import IssueLoader, SyncSettings
from quayside.plans.table_sync import upsert
from quayside.scratch import clearing_scratch, materialize
from quayside.sinks.type_tables import TypeTables
from quayside.streaming.runner import start


def _find_stale_keys(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the keys whose version in `incoming_df` is older than the one in `ledger_df`."""
    version = struct(*VERSION_ORDER)
    latest_df = ledger_df.select(*ISSUE_KEY, version.alias("newest"))
    return (
        incoming_df.join(latest_df, ISSUE_KEY)
        .filter(version < col("newest"))
        .select(*ISSUE_KEY)
    )


@clearing_scratch()
def apply_arrivals(feed: DataFrame, loader: IssueLoader) -> None:
    """Upsert the versions in `feed` that are not older than the ones in the ledger.

    The ledger tracks each issue's latest version, even if its type has no table, so that a stale
    version with a synced type cannot reinsert the issue. The ledger is written last and equal
    versions are reapplied, so retrying a batch is idempotent regardless of where it failed.
    """
    changes = get_latest_and_rejected(
        validate_records(filter_by_projects(feed, loader.settings.projects))
    )
    ledger = loader.tables.ledger
    with loader.staged(changes) as batch:
        if ledger.exists():
            batch = batch.without(
                materialize(_find_stale_keys(batch.changed, ledger.read()))
            )
        loader.apply(batch)
        if batch.counts.n_changed:
            upsert(ledger, batch.changed.select(*ISSUE_KEY, *VERSION_ORDER), ISSUE_KEY)


def upsert_issues(
    feed: DataFrame,
    tables: TypeTables,
    fields: DataFrame,
    types: DataFrame,
    checkpoint_dir: str,
    settings: SyncSettings = SyncSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of the streaming `feed` into `tables`. No version is dropped for arriving late."""
    loader = IssueLoader(tables, fields, types, settings)
    tables.recover()
    writer = feed.writeStream.foreachBatch(lambda df, _: apply_arrivals(df, loader))
    return start(writer, checkpoint_dir, interval)
