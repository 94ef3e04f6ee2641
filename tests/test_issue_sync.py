"""Tests for full and incremental loads of the issue type tables."""

from __future__ import annotations

import json
import random
import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct, substring, to_json

from quayside.plans.issue_export import export_tables
from quayside.plans.issue_sync import (
    SyncResult,
    SyncSettings,
    repair_issues,
    sync_issues,
)
from quayside.session import session_settings, get_shuffle_partitions
from quayside.sinks.catalog import CatalogDataset
from quayside.sinks.issue_tables import CatalogIssueTables, IssueTables
from quayside.sinks.parquet import ParquetDataset, ParquetTable
from quayside.sinks.type_tables import RewritePlan
from quayside.sources.issues import LandedFeedSource
from tests import brute_force
from tests.support import assert_rows, make_lookup_tables, make_feed, record

SETTINGS = SyncSettings(exclude_types=["Epic"], exclude_fields=["Notes"])


@pytest.fixture
def tables(spark, tmp_path):
    return IssueTables(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def catalog_tables(spark, tmp_path):
    return CatalogIssueTables(
        CatalogDataset(
            spark, f"test_{uuid.uuid4().hex}", location=str(tmp_path / "warehouse")
        )
    )


@pytest.fixture(params=["tables", "catalog_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def snapshot_files(directory) -> set:
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def sync(tables, *records, settings=SETTINGS, project="T", job=sync_issues):
    feed_df = make_feed(tables.spark, *records, project=project)
    return job(
        LandedFeedSource(feed_df, *make_lookup_tables(tables.spark)), tables, settings
    )


def at(time_of_day: str) -> str:
    return f"2024-06-01T{time_of_day}.000Z"


def read_issue_states(tables):
    return tables.read().select(
        "jira", "table_name", substring(col("Mise_a_jour").cast("string"), 12, 8)
    )


def to_json_by_key(df) -> dict[str, dict]:
    return {
        key: json.loads(text)
        for key, text in df.select("jira", to_json(struct("*"))).collect()
    }


def test_incremental_sync_upserts_and_moves_issues(spark, tables):
    unchanged = record("T-1", "Bug", at("09:00:00"))
    overlapping = record("T-4", "Bug", at("10:05:30"))
    before = [
        record("T-2", "Bug", at("09:10:00")),
        record("T-3", "Task", at("09:20:00")),
        record("T-6", "Bug", at("09:30:00")),
        record("T-7", "Bug", at("09:40:00")),
    ]
    after = [
        record("T-2", "Bug", at("11:00:00")),
        record("T-3", "Bug", at("11:01:00")),
        record("T-5", "Sub task", at("11:02:00")),
        record("T-6", "Epic", at("11:03:00")),
        record("T-8", "Bug", at("10:05:00")),
    ]
    sync(tables, unchanged, overlapping, *before)
    assert sync(tables, unchanged, overlapping, *after) == SyncResult(
        n_changed=5, n_written=4, n_rejected=0
    )
    expected = [
        ("T-1", "Bug", "09:00:00"),
        ("T-2", "Bug", "11:00:00"),
        ("T-3", "Bug", "11:01:00"),
        ("T-4", "Bug", "10:05:30"),
        ("T-5", "Sub_task_subtask", "11:02:00"),
        ("T-7", "Bug", "09:40:00"),
    ]
    assert_rows(read_issue_states(tables), expected)
    row_counts = {
        name: spark.read.parquet(tables.path_of(project, name)).count()
        for project, name in tables.names()
    }
    assert row_counts == {"Bug": 5, "Sub_task_subtask": 1, "Task": 0}

    sync(tables, unchanged, overlapping, *after)
    assert_rows(read_issue_states(tables), expected)


def test_incremental_syncs_match_full_load(spark, tables, tmp_path):
    rng = random.Random(4)
    issue_types = ["Bug", "Task", "Epic", "Unlisted"]
    history = [
        record(
            f"T-{rng.randrange(25)}",
            rng.choice(issue_types),
            at(f"10:{n // 2:02}:{n % 2}1"),
            n=n,
        )
        for n in range(90)
    ]
    for n_records in (30, 60, 90):
        sync(tables, *history[:n_records])
    full_load_tables = IssueTables(spark, str(tmp_path / "at_once"))
    sync(full_load_tables, *history)
    assert to_json_by_key(tables.read()) == to_json_by_key(full_load_tables.read())
    assert tables.read().count() == len(to_json_by_key(tables.read()))


def test_sync_renames_fields_infers_types_and_converts_to_utc(tables):
    local_ts = "2024-03-01T10:59:59.5+1100"
    fields = {
        "cf_1": {"seen": [local_ts], "by": {}},
        "cf_2": "secret",
        "other": "2024-03-01T10:59:59.5+0200",
    }
    sync(tables, record("T-1", **fields))
    dtypes = dict(tables.table("T", "Bug").dtypes)
    assert dtypes["Mise_a_jour"] == "timestamp_ntz"
    assert dtypes["_1er_contact"] == "struct<by:void,seen:array<timestamp_ntz>>"
    assert {"Notes", "cf_2", "updated"}.isdisjoint(dtypes)
    row = tables.read().first()
    assert row["_1er_contact"].seen == [datetime(2024, 2, 29, 23, 59, 59, 500_000)]
    assert (row.jira, row.other) == ("T-1", fields["other"])


def test_fields_colliding_with_internal_columns_keep_their_names(any_tables):
    fields = {
        name: f"own {name}"
        for name in "_load jira type_name project_key table_name digest tag".split()
    }
    for time_of_day in ("09:00:00", "10:00:00"):
        colliding_record = record("T-1", updated=at(time_of_day))
        colliding_record["fields"] |= fields
        sync(any_tables, colliding_record, record("T-2", updated=at("09:00:00")))
    stored_df = any_tables.table("T", "Bug").select("_issue.jira", *fields)
    assert_rows(
        stored_df, [("T-1", *fields.values()), ("T-2", None, "T-2", *[None] * 5)]
    )


@pytest.mark.parametrize(
    "runs",
    [[(0, 1)], [(0,), (1,)], [(1,), (0,)]],
    ids=["together", "long first", "short first"],
)
def test_sync_preserves_numeric_precision(tables, runs):
    fields = [
        {"size": 2**53 + 1, "serial": 123456789012345678901234},
        {"size": 1.5, "serial": 7},
    ]
    for hour, run in enumerate(runs):
        sync(
            tables,
            *(
                record(f"T-{index}", updated=at(f"1{hour}:00:00"), **fields[index])
                for index in run
            ),
        )
    json_rows = (
        tables.read()
        .orderBy("jira")
        .select(to_json(struct("size", "serial")))
        .collect()
    )
    assert [json.loads(text, parse_float=Decimal) for (text,) in json_rows] == fields


def test_low_precision_numbers_do_not_widen_double_column(tables):
    for hour, size in enumerate([1.5, 3, 0.25]):
        sync(tables, record(f"T-{hour}", updated=at(f"1{hour}:00:00"), size=size))
    assert dict(tables.read().dtypes)["size"] == "double"


def test_field_name_collision_keeps_last_value(tables):
    collisions = [
        {"cf_3": "a", "cf_4": "b"},
        {"cf_4": "b", "cf_3": "a"},
        {"cf_3": "a", "cf_4": None},
        {"cf_3": "a"},
    ]
    sync(
        tables,
        *(record(f"T-{index}", **fields) for index, fields in enumerate(collisions)),
    )
    assert_rows(
        tables.read().select("jira", "Ref__"),
        [("T-0", "b"), ("T-1", "a"), ("T-2", None), ("T-3", "a")],
    )


def test_id_field_overrides_envelope_id_even_when_null(tables):
    escaped = json.dumps(record("T-4", id=None)).replace(
        '"id": null', '"\\u0069d": null'
    )
    sync(
        tables,
        record("T-1"),
        record("T-2", id="own"),
        record("T-3", id=None),
        escaped,
        record("T-5", x={"id": None}),
    )
    expected = [
        ("T-1", "1"),
        ("T-2", "own"),
        ("T-3", None),
        ("T-4", None),
        ("T-5", "1"),
    ]
    assert_rows(tables.read().select("jira", "id"), expected)


def test_schema_evolution_handles_new_fields_and_type_changes(tables):
    sync(tables, record("T-1", updated=at("09:00:00"), late=None, size=1, owner="me"))
    sync(
        tables,
        record(
            "T-2",
            updated=at("10:00:00"),
            late={"a": 1},
            size=2.5,
            owner={"name": "you"},
            new=True,
        ),
    )
    rows = to_json_by_key(tables.read().select("jira", "late", "size", "owner", "new"))
    assert rows["T-1"] == {"jira": "T-1", "size": 1, "owner": "me"}
    assert rows["T-2"] == {
        "jira": "T-2",
        "late": {"a": 1},
        "size": 2.5,
        "owner": {"name": "you"},
        "new": True,
    }


def random_value(rng: random.Random, depth: int = 0):
    """Generate a random JSON value with field names that require quoting."""
    if depth > 2 or rng.random() < 0.45:
        return rng.choice(
            [
                None,
                True,
                7,
                2**40,
                -2.5,
                "",
                "7",
                "é",
                "2024-03-01T10:59:59.5+1100",
                {},
                [],
            ]
        )
    if rng.random() < 0.4:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(1, 3))]
    names = rng.sample(["name", "a.b", "`", "", "x: <y>", "'\\", "element", "1"], 2)
    return {name: random_value(rng, depth + 1) for name in names}


def flatten_json(document) -> dict:
    """Map JSON paths to non-null scalars, masking timestamps so they compare equal regardless of stored type."""
    scalars = (
        (path, value)
        for path, value in brute_force.walk_json(document)
        if isinstance(value, (str, int, float))
    )
    return {
        path: "a time" if str(value).startswith("2024-02-29") else value
        for path, value in scalars
    }


@pytest.mark.parametrize("seed", range(3))
def test_sync_preserves_values_across_random_schemas(tables, seed):
    rng, source = random.Random(seed), {}
    for run in range(3):
        batch = {
            f"T-{run}{n}": {
                f"f{m}": random_value(rng) for m in rng.sample(range(40), 15)
            }
            for n in range(3)
        }
        sync(
            tables,
            *(
                record(key, updated=at(f"1{run}:00:01"), **fields)
                for key, fields in batch.items()
            ),
        )
        source |= batch
    df = tables.read()
    stored = to_json_by_key(df.select("jira", df.colRegex("`f[0-9]+`")))
    assert flatten_json(stored) == flatten_json(
        {
            key: {"jira": key, **brute_force.with_utc_times(source[key])}
            for key in source
        }
    )


def test_per_type_schemas_are_preserved_when_only_some_rows_change(any_tables):
    settings = replace(SETTINGS, schema_per_type=True)
    sizes = {"Bug": 1, "Task": "big"}
    initial = [
        record(f"T-{name}{n}", name, at("09:00:00"), size=size)
        for name, size in sizes.items()
        for n in (1, 2)
    ]
    updates = [
        record(f"T-{name}1", name, at("10:00:00"), size=size * 2)
        for name, size in sizes.items()
    ]
    for records in (initial, updates):
        sync(any_tables, *records, settings=settings)
    assert [dict(any_tables.table("T", name).dtypes)["size"] for name in sizes] == [
        "bigint",
        "string",
    ]
    assert_rows(any_tables.table("T", "Task").select("size"), [("big",), ("bigbig",)])


def test_rerun_without_new_data_writes_no_files(any_tables, tmp_path):
    records = (
        record("T-1", updated=at("09:00:30")),
        record("T-2", "Epic", at("09:00:40")),
        None,
    )
    sync(any_tables, *records)
    files = snapshot_files(tmp_path)
    rerun = sync(any_tables, *records)
    assert (rerun, rerun.tables_written, snapshot_files(tmp_path)) == (
        SyncResult(2, 1, 1),
        [],
        files,
    )
    assert sync(any_tables) == SyncResult(0, 0, 0) and snapshot_files(tmp_path) == files


def test_changed_record_with_same_update_timestamp_is_upserted(tables):
    for size in (1, 2):
        sync(tables, record("T-1", updated=at("09:00:30"), size=size))
    assert_rows(tables.read().select("size"), [(2,)])


def test_sync_rewrites_only_affected_tables(any_tables):
    sync(
        any_tables,
        *(
            record(f"T-{name}", name, at("09:00:30"))
            for name in ("Bug", "Task", "Sub task")
        ),
    )
    files = any_tables.table("T", "Sub_task_subtask").inputFiles()
    result = sync(
        any_tables,
        record("T-Task", "Bug", at("10:00:00")),
        record("T-Sub task", "Sub task", at("09:00:30")),
    )
    assert [name.lower() for _, name in result.tables_written] == ["bug", "task"]
    assert any_tables.table("T", "Sub_task_subtask").inputFiles() == files
    assert [any_tables.table("T", name).count() for name in ("Bug", "Task")] == [2, 0]


def test_catalog_tables_resolve_by_name_and_have_independent_schemas(
    spark, catalog_tables
):
    feed_df = make_feed(spark, record("T-1", size=1)).union(
        make_feed(spark, record("U-1", size="s"), project="U", first_id=2)
    )
    sync_issues(LandedFeedSource(feed_df, *make_lookup_tables(spark)), catalog_tables)
    table_dfs = (
        spark.table(f"{catalog_tables.name}.{name}") for name in ("t__bug", "u__bug")
    )
    assert [dict(df.dtypes)["size"] for df in table_dfs] == ["bigint", "string"]


def test_edge_case_project_keys_map_to_distinct_tables(spark, any_tables):
    projects = ["", "ops", "OPS", "a/b+c", "_x__y", "{é}=*", "%2F"]
    export_df = spark.createDataFrame(
        [(key, "1 b", key) for key in projects], ["project_key", "type_name", "jira"]
    )
    any_tables.restore(export_df, make_lookup_tables(spark)[1])
    any_tables.merge(delete=export_df.filter("project_key IN ('ops', '{é}=*')"))
    assert [project for project, _ in any_tables.names()] == sorted(projects)
    assert [any_tables.table(key, "_1_b").count() for key in projects] == [
        1,
        0,
        1,
        1,
        1,
        0,
        1,
    ]


def test_catalog_tables_write_one_file_each_and_limit_read_partitions(
    spark, catalog_tables
):
    export_df = spark.range(0, 120, 1, 4).selectExpr(
        "'P' || id % 10 AS project_key", "'Bug' AS type_name", "'K' AS jira"
    )
    catalog_tables.restore(export_df, make_lookup_tables(spark)[1])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        df = catalog_tables.read()
        assert df.rdd.getNumPartitions() <= max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
    assert len(df.inputFiles()) == 10
    assert_rows(
        df.groupBy("project_key").count(), [(f"P{index}", 12) for index in range(10)]
    )


def test_merge_joins_each_table_only_to_its_deleted_keys(
    spark, catalog_tables, monkeypatch
):
    deleted_rows = [
        ("T", "Bug", "T-1"),
        ("T", "Bug", "T-1"),
        ("T", "Task", "T-2"),
        ("U", "Bug", "U-1"),
    ]
    retained_rows = [("T", "Bug", None), ("T", "Task", "T-3"), ("U", "Bug", "T-1")]
    columns = ["project_key", "type_name", "jira"]
    original_rows_fn = RewritePlan.rows
    joined_keys = {}

    def capture_deleted_keys(plan, spark):
        joined_keys[min(plan.tables)] = [
            row.deleted_jira for row in plan.deleted.collect()
        ]
        return original_rows_fn(plan, spark)

    catalog_tables.restore(
        spark.createDataFrame(deleted_rows + retained_rows, columns),
        make_lookup_tables(spark)[1],
    )
    monkeypatch.setattr(RewritePlan, "rows", capture_deleted_keys)
    catalog_tables.merge(
        delete=spark.createDataFrame([*deleted_rows, ("T", "Bug", "T-9")], columns)
    )
    assert joined_keys == {
        ("T", "bug"): ["T-1"],
        ("T", "task"): ["T-2"],
        ("U", "bug"): ["U-1"],
    }
    assert_rows(catalog_tables.read().select(*columns), retained_rows)


def test_full_load_backfills_and_deletes_only_in_selected_projects(tables):
    sync(tables, record("T-1", "Task"), record("T-2", "Epic"))
    sync(tables, record("U-1"), project="U")
    sync(
        tables, record("T-2", "Epic"), settings=SyncSettings(projects=["T"], full=True)
    )
    assert_rows(
        tables.read().select("jira", "table_name"), [("T-2", "Epic"), ("U-1", "Bug")]
    )


def test_lookback_window_captures_late_arriving_updates(tables):
    sync(tables, record("T-1", updated=at("10:00:00")))
    late_records = record("T-2", updated=at("09:30:00")), record(
        "T-3", updated=at("08:30:00")
    )
    assert sync(tables, *late_records).n_changed == 0
    sync(tables, *late_records, settings=replace(SETTINGS, lookback=timedelta(hours=1)))
    assert_rows(tables.read().select("jira"), [("T-1",), ("T-2",)])


def test_repair_modifies_only_mismatched_issues(tables):
    unchanged = record("T-1", "Sub task", at("12:00:00"))
    sync(
        tables,
        unchanged,
        *(record(key, "Bug", at("09:00:00")) for key in ("T-2", "T-3", "T-4", "T-5")),
    )
    sync(tables, record("U-1", "Bug", at("09:00:00")), project="U")
    ParquetTable(tables.spark, tables.path_of("T", "Bug")).append(
        tables.table("T", "Bug").filter("jira = 'T-5'")
    )
    files = tables.table("T", "Sub_task_subtask").inputFiles()
    mismatched = [
        record("T-2", "Task", at("10:00:00")),
        record("T-3", "Epic", at("10:00:00")),
        record("T-5", "Bug", at("09:00:00")),
        record("T-6", "Bug", at("08:00:00")),
    ]

    def repair():
        return sync(
            tables,
            unchanged,
            *mismatched,
            settings=replace(SETTINGS, projects=["T"]),
            job=repair_issues,
        )

    assert repair() == SyncResult(n_changed=5, n_written=3, n_rejected=0)
    expected = [
        ("T-1", "Sub_task_subtask", "12:00:00"),
        ("T-2", "Task", "10:00:00"),
        ("T-5", "Bug", "09:00:00"),
        ("T-6", "Bug", "08:00:00"),
        ("U-1", "Bug", "09:00:00"),
    ]
    assert_rows(read_issue_states(tables), expected)
    assert tables.table("T", "Sub_task_subtask").inputFiles() == files
    assert repair() == SyncResult(0, 0, 0)


def test_invalid_records_are_quarantined_once(tables):
    # Synthetic, deliberately malformed payloads.
    invalid_records = [None, "<html>", record(None), record("T-2", updated="yesterday")]
    for _ in range(2):
        assert sync(tables, *invalid_records).n_rejected == len(invalid_records)
    assert_rows(
        tables.quarantine.read().select("reason"),
        zip(["no_payload", "not_json", "no_key", "bad_updated"]),
    )
    assert not tables.names()


def test_failed_table_write_leaves_all_tables_unchanged(any_tables, monkeypatch):
    original_rows_fn = RewritePlan.rows

    def fail_on_task_issues(plan, spark):
        return original_rows_fn(plan, spark).filter(
            "if(_issue.type_name = 'Task', raise_error('the storage went away'), true)"
        )

    sync(any_tables, record("T-1", updated=at("09:00:00")))
    changed = record("T-1", "Task", at("10:00:00"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="went away"):
        patch.setattr(RewritePlan, "rows", fail_on_task_issues)
        sync(any_tables, changed)
    assert_rows(read_issue_states(any_tables), [("T-1", "Bug", "09:00:00")])
    sync(any_tables, changed)
    assert_rows(read_issue_states(any_tables), [("T-1", "Task", "10:00:00")])


@pytest.mark.parametrize("n_renames", range(3))
def test_next_sync_recovers_from_interrupted_table_renames(
    catalog_tables, monkeypatch, n_renames
):
    original_rename = CatalogDataset._rename
    completed_renames = []

    def fail_after_n_renames(*args):
        if len(completed_renames) == n_renames:
            raise OSError("the catalog went away")
        completed_renames.append(original_rename(*args))

    sync(
        catalog_tables,
        record("T-1", "Bug", at("09:00:00")),
        record("T-2", "Task", at("09:00:00")),
    )
    new_records = record("T-3", "Bug", at("11:00:00")), record(
        "T-4", "Task", at("10:00:00")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(CatalogDataset, "_rename", fail_after_n_renames)
        sync(catalog_tables, *new_records)
    sync(catalog_tables, *new_records)
    assert_rows(catalog_tables.read().select("jira"), zip(["T-1", "T-2", "T-3", "T-4"]))
    assert catalog_tables.dataset.table_names() == ["t__bug", "t__task"]


def test_export_writes_one_table_per_type_and_truncates_stale_tables(
    spark, tables, tmp_path
):
    dataset = ParquetDataset(spark, str(tmp_path / "export"))
    types_df = make_lookup_tables(spark)[1]
    sync(
        tables,
        record("T-1", "Task", at("09:00:00"), size=1),
        record("T-2", "Bug", at("09:00:00"), size={"w": 2}),
    )
    assert set(export_tables(tables, types_df, dataset, ["T"])) == {"Bug", "Task"}
    sync(tables, record("T-1", "Bug", at("10:00:00"), size="big"))
    assert set(export_tables(tables, types_df, dataset, ["T"])) == {"Bug", "Task"}
    assert_rows(
        dataset.table("Bug").read().select("jira", "size"),
        [("T-1", "big"), ("T-2", '{"w":2}')],
    )
    assert dataset.table("Task").read().isEmpty()
