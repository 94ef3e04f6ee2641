"""Tests for table swaps, save modes, staging, chunked writes and write confirmation, including failure recovery."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from quayside.scratch import clearing_scratch, materialize, get_shared_dir, staged
from quayside.session import collect_metadata, create_local_df, session_settings
from quayside.sinks import confirm
from quayside.sinks.catalog import CatalogDataset
from quayside.sinks.confirm import ConfirmationPolicy, UnconfirmedWriteError
from quayside.sinks.connector import ConnectorDataset, build_connector_options
from quayside.sinks.parquet import ParquetDataset, ParquetTable
from quayside.sinks.writer import (
    TargetExistsError,
    WriteSettings,
    repartition_into_chunks,
    write_table,
)
from quayside.storage import StoragePath
from tests.support import assert_rows, get_executed_plan

NO_DELAY_SETTINGS = WriteSettings(confirmation=ConfirmationPolicy(seconds_apart=0))


def numbers(spark, *values, name="n"):
    return create_local_df(spark, [(value,) for value in values], f"{name} int")


def make_failing_df(spark):
    """Return a DataFrame that raises an error in one task when evaluated."""
    return spark.range(0, 8, 1, 4).select(
        when(col("id") == 7, raise_error("broken")).otherwise(1).alias("n")
    )


@pytest.fixture(params=["folder", "catalog"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        dataset = ParquetDataset(spark, str(tmp_path / "dataset"))
    else:
        dataset = CatalogDataset(
            spark, f"test_{uuid.uuid4().hex}", location=str(tmp_path / "dataset")
        )
    dataset.create()
    return dataset.table("numbers")


def test_save_modes(spark, target):
    def write(mode, *values):
        return write_table(numbers(spark, *values), target, WriteSettings(mode)).action

    assert write("error", 1) == "created"
    assert write("append", 1, 2) == "appended"
    assert write("ignore", 3) == "ignored"
    with pytest.raises(TargetExistsError):
        write("error", 4)
    assert_rows(target.read(), [(1,), (1,), (2,)])
    assert write("overwrite") == "overwritten"
    assert_rows(target.read(), [])
    with pytest.raises(ValueError, match="Unknown save mode"):
        WriteSettings("merge")


def test_recreates_target_on_schema_drift(spark, target):
    write_table(numbers(spark, 1, name="old"), target)
    assert write_table(numbers(spark, 2, name="OLD"), target).action == "overwritten"
    result = write_table(numbers(spark, 3, name="new"), target)
    assert (result.action, result.added, result.removed) == (
        "recreated",
        ["new"],
        ["old"],
    )
    assert target.read().columns == ["new"]


def test_append_adds_and_relaxes_columns(spark, target):
    target.overwrite(spark.sql("SELECT 1 AS id, 'd' AS desk"))
    target.append(spark.sql("SELECT 'web' AS channel, 2 AS ID"))
    assert_rows(target.read(), [(1, "d", None), (2, None, "web")])


def test_failed_staging_preserves_target_and_cleans_up_staged_data(
    spark, target, tmp_path
):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    (staging_dir / "keep.txt").write_text("not ours")
    write_table(numbers(spark, 1), target, WriteSettings(staging=str(staging_dir)))
    with pytest.raises(PySparkException, match="broken"):
        write_table(
            make_failing_df(spark), target, WriteSettings(staging=str(staging_dir))
        )
    assert_rows(target.read(), [(1,)])
    assert os.listdir(staging_dir) == ["keep.txt"]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
@pytest.mark.parametrize("old_column", ["n", "drifted"])
def test_failed_write_preserves_existing_data(spark, target, mode, old_column):
    target.overwrite(numbers(spark, 1, name=old_column))
    with pytest.raises(PySparkException, match="broken"):
        write_table(make_failing_df(spark), target, WriteSettings(mode))
    assert_rows(target.read().select(old_column), [(1,)])
    write_table(numbers(spark, 2), target)
    assert_rows(target.read(), [(2,)])


def test_write_with_missing_rows_is_not_committed(spark, target, monkeypatch):
    target.overwrite(numbers(spark, 9))
    original_overwrite = target.overwrite
    monkeypatch.setattr(
        target,
        "overwrite",
        lambda df, **options: original_overwrite(df.filter("n > 1"), **options),
    )
    with pytest.raises(UnconfirmedWriteError, match="3 rows sent, 2 found"):
        write_table(numbers(spark, 1, 2, 3), target)
    assert_rows(target.read(), [(9,)])


def test_table_is_readable_by_path_and_lists_previous_versions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "numbers"))
    table.overwrite(numbers(spark, 1))
    table.overwrite(numbers(spark, 2))
    assert_rows(spark.read.parquet(f"{table.superseded_paths()[-1]}/numbers"), [(1,)])
    table.append(numbers(spark, 3))
    table.append(numbers(spark, 4, name="m"))
    assert_rows(spark.read.parquet(table.path), [(2, None), (3, None), (None, 4)])
    assert pq.read_table(table.path).shape == (3, 2)


def test_append_with_same_schema_does_not_rewrite_files(spark, target):
    target.overwrite(numbers(spark, 1))
    files = set(target.read().inputFiles())
    write_table(
        numbers(spark, 2, 3),
        target,
        WriteSettings("append", piece_bytes=1),
        size_bytes=2,
    )
    assert files < set(target.read().inputFiles())
    assert_rows(target.read(), [(1,), (2,), (3,)])


@pytest.mark.parametrize("n_renames", range(4))
def test_swap_interrupted_at_any_rename_recovers_old_or_new_version(
    spark, tmp_path, monkeypatch, n_renames
):
    table = ParquetTable(spark, str(tmp_path / "odd {path} [1]"))
    original_move = StoragePath.move_to
    completed_moves = []

    def fail_after_n_renames(source, destination):
        if len(completed_moves) == n_renames:
            raise OSError("the storage went away")
        completed_moves.append(original_move(source, destination))

    table.overwrite(numbers(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(StoragePath, "move_to", fail_after_n_renames)
        table.overwrite(numbers(spark, 2))
    table.merge(delete=numbers(spark), insert=numbers(spark, 3))
    assert sorted(pq.read_table(table.path)["n"].to_pylist()) == [
        2 if n_renames else 1,
        3,
    ]


def test_merge_deletes_by_key_and_inserts_by_column_name(spark, target):
    target.overwrite(
        create_local_df(
            spark, [("a", 1), ("b", 1), ("c", None), ("d", 2)], "part string, key int"
        )
    )
    target.merge(
        numbers(spark, 1, None, name="key"), spark.sql("SELECT 1 AS KEY, true AS new")
    )
    assert_rows(target.read(), [("c", None, None), ("d", 2, None), (None, 1, True)])


def test_deleting_all_rows_preserves_schema(spark, target):
    target.overwrite(create_local_df(spark, [("a", 1)], "part string, key int"))
    target.merge(delete=numbers(spark, 1, name="key"))
    assert (target.read().columns, target.read().count()) == (["part", "key"], 0)


def test_transactional_format_uses_single_merge_statement(spark, tmp_path, monkeypatch):
    """Spark bundles no transactional format, so it only parses the MERGE and DuckDB runs it on the same rows."""
    dataset = CatalogDataset(spark, f"test_{uuid.uuid4().hex}", location=str(tmp_path))
    duckdb_conn = duckdb.connect()
    dataset.create()
    table = dataset.table("t")
    original_sql = spark.sql
    table.overwrite(
        create_local_df(
            spark,
            [(1, "old"), (1, "old"), (2, "old"), (None, "old")],
            "key int, `a b` string",
        )
    )
    duckdb_conn.from_arrow(table.read().toArrow()).create("t")

    def run_merge_in_duckdb(statement: str):
        if "MERGE INTO" not in statement:
            return original_sql(statement)
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        view = statement.partition("USING ")[2].split()[0]
        duckdb_conn.from_arrow(spark.table(view).toArrow()).create(view)
        return duckdb_conn.sql(statement.replace(table.name, "t").replace("`", '"'))

    monkeypatch.setattr(spark, "sql", run_merge_in_duckdb)
    dataset.transactional = True
    table.merge(
        numbers(spark, 1, 1, 5, None, name="key"),
        create_local_df(spark, [("new", 1)], "`a b` string, key int"),
    )
    assert duckdb_conn.sql("FROM t ORDER BY ALL").fetchall() == [
        (1, "new"),
        (2, "old"),
        (None, "old"),
    ]


def test_table_names_with_special_characters_stay_inside_dataset_dir(spark, tmp_path):
    dataset = ParquetDataset(spark, str(tmp_path / "dataset"))
    names = ["..", "a/b", "*", "_x", "é t"]
    for i, name in enumerate(names):
        dataset.table(name).overwrite(numbers(spark, i))
    assert [dataset.table(name).read().collect() for name in names] == [
        [(i,)] for i in range(len(names))
    ]
    assert os.listdir(tmp_path) == ["dataset"]


@pytest.mark.parametrize("max_tasks", [1, 3, 10, 50])
def test_skewed_input_writes_one_evenly_sized_file_per_chunk(
    spark, tmp_path, max_tasks
):
    df = (
        spark.range(0, 2000, 1, 1)
        .union(spark.range(2000, 2007, 1, 2))
        .union(spark.range(2007, 2990, 1, 1))
    )
    write_table(
        df,
        ParquetTable(spark, str(tmp_path)),
        WriteSettings(piece_bytes=100, max_tasks=max_tasks),
        901,
    )
    counts = [pq.read_metadata(file).num_rows for file in tmp_path.glob("*.parquet")]
    assert len(counts) == 10 and all(abs(count - 299) <= 3 for count in counts)
    assert_rows(spark.read.parquet(str(tmp_path)), zip(range(2990)))


def test_sorts_before_repartition_only_if_row_order_is_nondeterministic(
    spark, tmp_path
):
    spark.range(0, 600, 1, 2).write.parquet(str(tmp_path / "source"))
    df = (
        spark.read.parquet(str(tmp_path / "source"))
        .filter("id % 2 = 0")
        .selectExpr("string(id) AS text")
    )
    repartitioned_df = repartition_into_chunks(df, 6, 6)
    assert "Sort " not in get_executed_plan(repartitioned_df)
    assert_rows(
        repartitioned_df.groupBy(spark_partition_id()).count(),
        [(i, 50) for i in range(6)],
    )
    for nondeterministic_df in (
        df.distinct(),
        df.repartition("text"),
        df.filter("rand() < 0.5"),
    ):
        assert "Sort " in get_executed_plan(
            repartition_into_chunks(nondeterministic_df, 6, 6)
        )


@pytest.mark.parametrize(("own", "expected"), [("1g", str(32 << 20)), ("1m", "1m")])
def test_chunked_write_caps_and_restores_max_partition_bytes(
    spark, tmp_path, own, expected
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []

    class SpyTable(ParquetTable):
        def overwrite(self, df, **options):
            observed_values.append(spark.conf.get(conf_key))
            super().overwrite(df, **options)

    with session_settings(spark, {conf_key: own}):
        write_table(
            numbers(spark, 1),
            SpyTable(spark, str(tmp_path / "copy")),
            WriteSettings(confirmation=None),
            1,
        )
        assert (observed_values, spark.conf.get(conf_key)) == ([expected], own)


def test_empty_table_with_stale_size_is_readable(spark, target):
    write_table(numbers(spark), target, WriteSettings(piece_bytes=1), size_bytes=5)
    assert (target.read().columns, target.read().count()) == (["n"], 0)


class NeverStartingSink(ParquetTable):
    def overwrite(self, df, **options):
        pass


class DiscardingSink(ParquetTable):
    def overwrite(self, df, **options):
        df.write.format("noop").mode("overwrite").save()


class CorruptingSink(ParquetTable):
    def overwrite(self, df, **options):
        super().overwrite(df.replace(2, 3))


@pytest.mark.parametrize(
    ("sink", "is_fresh"),
    [(NeverStartingSink, False), (DiscardingSink, False), (CorruptingSink, True)],
)
def test_detects_silent_write_failure_after_three_polls(
    spark, tmp_path, monkeypatch, sink, is_fresh
):
    delays = []
    monkeypatch.setattr(confirm, "sleep", delays.append)
    ParquetTable(spark, str(tmp_path)).overwrite(numbers(spark, 1, 2))
    with pytest.raises(UnconfirmedWriteError) as exc_info:
        write_table(numbers(spark, 1, 2), sink(spark, str(tmp_path)))
    assert exc_info.value.check.is_fresh == is_fresh
    assert delays == [5, 5]


def test_confirms_eventually_consistent_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        confirm,
        "sleep",
        lambda _: ParquetTable(spark, str(tmp_path)).overwrite(numbers(spark, 1)),
    )
    assert write_table(
        numbers(spark, 1), DiscardingSink(spark, str(tmp_path))
    ).check.verified


def spy_on(monkeypatch, method: str) -> list[tuple]:
    """Patch a DataFrameWriter method and return a list that records (destination, kwargs) for each call."""
    calls = []
    original = getattr(DataFrameWriter, method)

    def spy(writer, destination, **kwargs):
        calls.append((destination, kwargs))
        return original(writer, destination, **kwargs)

    monkeypatch.setattr(DataFrameWriter, method, spy)
    return calls


@pytest.mark.parametrize(
    ("bucket", "expected"),
    [
        (
            None,
            {
                "writeMethod": "direct",
                "allowFieldAddition": "true",
                "allowFieldRelaxation": "true",
            },
        ),
        ("made-up-bucket", {"temporaryGcsBucket": "made-up-bucket"}),
    ],
)
def test_passes_format_and_options_to_writer(
    spark, tmp_path, monkeypatch, bucket, expected
):
    save_as_table_calls = spy_on(monkeypatch, "saveAsTable")
    save_calls = spy_on(monkeypatch, "save")
    catalog = CatalogDataset(
        spark,
        f"test_{uuid.uuid4().hex}",
        "orc",
        build_connector_options(bucket),
        str(tmp_path),
    )
    catalog.create()
    connector = ConnectorDataset(
        "project.data", "noop", lambda _: None, build_connector_options(bucket)
    )
    for dataset in (catalog, catalog, connector):
        write_table(numbers(spark, 1), dataset.table("t"), WriteSettings("append"))
    assert [
        kwargs.items() >= {"format": "orc", **expected}.items()
        for _, kwargs in save_as_table_calls
    ] == [True, True]
    assert save_calls == [
        ("project.data.t", {"format": "noop", "mode": "append", **expected})
    ]


@pytest.mark.parametrize(
    ("days", "verified"),
    [
        ([None, 1], True),
        ([1, None, 1, 2], True),
        ([1] * 4, False),
        ([1, None, None, None], False),
        ([None] * 4, False),
    ],
)
def test_confirms_connector_write_by_reported_modification_time(spark, days, verified):
    modified_times = iter([day and datetime(2024, 1, day) for day in days])
    table = ConnectorDataset("data", "noop", lambda _: next(modified_times)).table("t")
    try:
        check = write_table(numbers(spark, 1, 2), table, NO_DELAY_SETTINGS).check
    except UnconfirmedWriteError as error:
        check = error.check
    assert (check.verified, check.n_sent, check.n_looks) == (verified, 2, len(days) - 1)


def test_catalog_table_uses_modified_at_callback(spark):
    stale_dataset = CatalogDataset(
        spark, f"test_{uuid.uuid4().hex}", modified_at=lambda _: datetime(2024, 1, 1)
    )
    stale_dataset.create()
    with pytest.raises(UnconfirmedWriteError, match="was not modified"):
        write_table(numbers(spark, 1), stale_dataset.table("t"), NO_DELAY_SETTINGS)


def test_replacing_managed_table_preserves_original_data(spark, tmp_path):
    dataset = CatalogDataset(spark, f"test_{uuid.uuid4().hex}", location=str(tmp_path))
    dataset.create()
    numbers(spark, 1).write.saveAsTable(dataset.table("t").name)
    for value in (2, 3):
        write_table(numbers(spark, value), dataset.table("t"))
    assert [dataset.table(name).read().collect() for name in dataset.table_names()] == [
        [(3,)],
        [(1,)],
    ]


def test_writes_intermediate_tables_to_shared_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_dir(spark) in file
        for file in materialize(numbers(spark, 1)).inputFiles()
    )
    with staged(numbers(spark, 1)) as staged_df:
        files = [file.removeprefix("file://") for file in staged_df.inputFiles()]
        assert all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))


def test_scratch_context_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(numbers(spark, 1))
    with clearing_scratch():
        files = [
            file.removeprefix("file://") for file in materialize(outer_df).inputFiles()
        ]
    assert files and not any(map(os.path.exists, files))
    assert_rows(outer_df, [(1,)])


def test_session_settings_are_restored(spark):
    key = "spark.sql.caseSensitive"
    with session_settings(spark, {key: "true"}):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == "false"


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "tables", limit=3)) == 3
    with pytest.raises(ValueError, match="More than 3 tables"):
        collect_metadata(spark.range(4), "tables", limit=3)
