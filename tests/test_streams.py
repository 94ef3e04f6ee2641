"""Tests for streaming queries across restarts, with late, duplicate and out-of-order records."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from quayside.plans.issue_sync import SyncSettings
from quayside.queries.site import SYNC_SETTINGS, select_issue_states, read_tables
from quayside.queries.streams_sql import STREAM_ISSUE_UPSERT_SQL
from quayside.session import create_local_df
from quayside.sinks.issue_tables import IssueTables
from quayside.sinks.parquet import ParquetTable
from quayside.sources.folder import stream_table
from quayside.streaming.appends import append_table, land_pages
from quayside.streaming.monitors import monitor_feed_health, monitor_fields
from quayside.streaming.runner import await_all, rows_per_batch
from quayside.streaming.upserts import upsert_issues
from tests.support import (
    FEED_COLUMNS,
    PAGE_COLUMNS,
    assert_matches_sql,
    assert_rows,
    make_lookup_tables,
    make_feed,
    record,
)

EARLY = "2024-05-20T10:00:00.000Z"
LATE = "2024-05-31T10:00:00.000Z"


class LandingFolder:
    """A Parquet landing directory used as a streaming source."""

    def __init__(self, spark, base_dir, schema: str):
        (base_dir / "inbox").mkdir()
        self.path = str(base_dir / "inbox")
        self.checkpoint = str(base_dir / "checkpoint")
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def land(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path, FEED_COLUMNS)


def upsert(spark, inbox, tables):
    settings = SyncSettings(exclude_types=["Epic"])
    await_all(
        upsert_issues(
            inbox.stream, tables, *make_lookup_tables(spark), inbox.checkpoint, settings
        )
    )


def test_older_version_does_not_overwrite_newer(spark, inbox, tmp_path):
    tables = IssueTables(spark, str(tmp_path / "warehouse"))
    inbox.land(
        make_feed(
            spark,
            record("T-1", "Epic", LATE),
            record("T-2", "Bug", EARLY),
            record("T-3", "Task", LATE),
        )
    )
    upsert(spark, inbox, tables)
    late_records = [record(key, "Bug", EARLY) for key in ("T-1", "T-3", "T-4")] + [
        record("T-2", "Task", LATE)
    ]
    inbox.land(make_feed(spark, *late_records, None, first_id=4))
    upsert(spark, inbox, tables)
    assert_rows(
        tables.read().select("jira", "table_name"),
        [("T-2", "Task"), ("T-3", "Task"), ("T-4", "Bug")],
    )
    assert_rows(
        tables.quarantine.read().select("fetch_id", "reason"), [(8, "no_payload")]
    )


def test_upsert_is_independent_of_batch_boundaries_and_arrival_order(
    spark, inbox, odd_dir, tmp_path
):
    feed_df, fields_df, types_df = read_tables(
        spark, odd_dir, "issue_feed", "tracker_fields", "issue_types"
    )
    for bucket in (2, 0, 1):
        inbox.land(feed_df.filter(f"fetch_id % 3 = {bucket}"))
    tables = IssueTables(spark, str(tmp_path / "warehouse"))
    stream_df = (
        spark.readStream.schema(FEED_COLUMNS)
        .option("maxFilesPerTrigger", 1)
        .parquet(inbox.path)
    )
    query = upsert_issues(
        stream_df, tables, fields_df, types_df, inbox.checkpoint, SYNC_SETTINGS
    )
    await_all(query)
    assert len(rows_per_batch(query)) == 3
    assert_matches_sql(
        select_issue_states(tables.read(), fields_df).drop("n_histories"),
        odd_dir,
        STREAM_ISSUE_UPSERT_SQL,
    )


def test_replays_failed_batch_without_duplicates(spark, inbox, tmp_path, monkeypatch):
    tables = IssueTables(spark, str(tmp_path / "warehouse"))

    def raise_storage_error(*_):
        raise OSError("the storage went away")

    inbox.land(make_feed(spark, record("T-1"), None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(tables.ledger, "overwrite", raise_storage_error)
        upsert(spark, inbox, tables)
    upsert(spark, inbox, tables)
    assert (tables.read().count(), tables.quarantine.read().count()) == (1, 1)


def test_health_monitor_deduplicates_fetches_across_restarts(spark, inbox, tmp_path):
    health_table = ParquetTable(spark, str(tmp_path / "health"))
    first_df = make_feed(spark, record("T-1", updated=LATE))
    second_df = make_feed(
        spark, record("T-2", updated=LATE), record("T-3", updated=EARLY), first_id=2
    )
    for batch_df in (first_df.union(first_df), first_df.union(second_df)):
        inbox.land(batch_df)
        await_all(monitor_feed_health(inbox.stream, health_table, inbox.checkpoint))
    expected = [(date(2024, 5, 31), 2, 0), (date(2024, 5, 20), 1, 1)]
    assert_rows(
        health_table.read().select("update_day", "n_versions", "n_late"), expected
    )


def test_late_record_backdates_first_seen_timestamp(spark, inbox, tmp_path):
    seen_fields_table = ParquetTable(spark, str(tmp_path / "seen"))
    fields_df = make_lookup_tables(spark)[0]
    for day, fields in [
        (9, {"cf_1": "", "empty": {}}),
        (2, {"cf_1": 0, "unlisted": []}),
    ]:
        payload = json.dumps({"fields": fields})
        inbox.land(
            create_local_df(
                spark, [(day, "T", datetime(2024, 6, day), payload)], FEED_COLUMNS
            )
        )
        await_all(
            monitor_fields(inbox.stream, fields_df, seen_fields_table, inbox.checkpoint)
        )
    june_2 = datetime(2024, 6, 2)
    june_9 = datetime(2024, 6, 9)
    assert_rows(
        seen_fields_table.read(),
        [("T", "cf_1", june_2, june_9, True), ("T", "unlisted", june_2, june_2, False)],
    )


def test_ingests_each_page_exactly_once(spark, tmp_path):
    inbox = LandingFolder(spark, tmp_path, PAGE_COLUMNS)
    landing_path = str(tmp_path / "landing")
    quarantine_path = str(tmp_path / "bad")
    issue = record("T-1", zebra=1, ant=2)
    # The second body is synthetic, deliberately truncated JSON.
    bodies = [
        json.dumps({"issues": [issue, 5]}),
        '{"issues": [',
        json.dumps({"issues": [issue]}),
    ]
    for page_id, body in enumerate(bodies):
        inbox.land(
            create_local_df(
                spark, [(page_id, 1, "T", 0, datetime(2024, 6, 1), body)], PAGE_COLUMNS
            )
        )
        await_all(
            *land_pages(inbox.stream, landing_path, quarantine_path, inbox.checkpoint)
        )
    issue_json = json.dumps(issue, separators=(",", ":"))
    assert_rows(
        spark.read.parquet(landing_path).select("page_id", "payload"),
        [(0, issue_json), (0, "5"), (2, issue_json)],
    )
    assert_rows(
        spark.read.parquet(quarantine_path).select("page_id", "body"),
        [(1, '{"issues": [')],
    )


def test_restarted_append_reports_only_new_rows(spark, tmp_path, caplog):
    caplog.set_level("INFO", "quayside")
    inbox = LandingFolder(spark, tmp_path, "id bigint, fee decimal(4,1)")
    target_path = str(tmp_path / "copy")
    for batch_id, ids_df in enumerate([spark.range(3), spark.range(3, 5)]):
        inbox.land(ids_df.selectExpr("id", "CAST(id / 2 AS decimal(4,1)) AS fee"))
        query = append_table(inbox.stream, target_path, inbox.checkpoint)
        await_all(query)
        assert rows_per_batch(query) == {batch_id: ids_df.count()}
        assert caplog.text.count(f"batch {batch_id}: {ids_df.count()} rows") == 1
    assert_rows(spark.read.parquet(target_path), [(i, i / 2) for i in range(5)])


def test_processes_file_backlog_in_size_limited_batches(spark, tmp_path):
    spark.range(0, 30, 1, 3).write.parquet(str(tmp_path / "numbers.parquet"))
    stream_df = stream_table(spark, str(tmp_path), "numbers", batch_bytes=1)
    query = append_table(
        stream_df, str(tmp_path / "copy"), str(tmp_path / "checkpoint")
    )
    await_all(query)
    assert rows_per_batch(query) == {0: 10, 1: 10, 2: 10}
