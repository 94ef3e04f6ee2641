"""Tests for the CLI, run in-process against the test SparkSession."""

from __future__ import annotations

import pytest

from quayside import queries
from quayside.cli import main
from quayside.sinks.issue_tables import IssueTables
from quayside.sinks.parquet import ParquetDataset, ParquetTable
from tests.support import assert_rows, read_table_rows


def test_replicate_copies_selected_tables(spark, odd_dir, tmp_path):
    flags = ["--exclude", "permits", "--only", "permits", "offices"]
    main(
        [
            "replicate",
            "--source",
            odd_dir,
            "--schema",
            "s",
            "--dataset",
            str(tmp_path),
            "--decimals",
            "exact",
            *flags,
        ]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"permits", "offices", "_swap"}
    permits = ParquetDataset(spark, str(tmp_path)).table("permits").read()
    assert (permits.count(), dict(permits.dtypes)["fee"]) == (
        len(read_table_rows(odd_dir, "permits")),
        "decimal(12,2)",
    )


def test_replicate_exits_with_failed_table_names(spark, odd_dir, tmp_path):
    args = [
        "replicate",
        "--source",
        odd_dir,
        "--schema",
        "s",
        "--dataset",
        str(tmp_path),
        "--only",
        "offices",
    ]
    main([*args, "--mode", "error"])
    with pytest.raises(SystemExit, match="offices"):
        main([*args, "--mode", "error"])


def test_replicate_by_table_id_confirms_write_with_modified_sql(
    spark, odd_dir, tmp_path
):
    args = [
        "replicate",
        "--source",
        odd_dir,
        "--schema",
        "s",
        "--dataset",
        f"{tmp_path}/d",
        "--only",
        "offices",
    ]
    main(
        [
            *args,
            "--by-table-id",
            "--format",
            "orc",
            "--modified-sql",
            "SELECT now() WHERE :table_id != ''",
        ]
    )
    assert spark.read.orc(f"{tmp_path}/d.offices").count() == len(
        read_table_rows(odd_dir, "offices")
    )


def test_sync_issues_writes_catalog_tables(spark, odd_dir):
    main(
        [
            "sync-issues",
            "--feed",
            odd_dir,
            "--dataset",
            "cli_synced",
            "--catalog",
            "parquet",
            "--projects",
            "A",
        ]
    )
    assert not spark.table("cli_synced.a__anomalie").isEmpty()


def test_dry_run_prints_plan_without_writing(spark, odd_dir, tmp_path, capsys):
    location_args = ["--source", odd_dir, "--schema", "s", "--dataset", str(tmp_path)]
    main(["replicate", *location_args, "--only", "offices", "--dry-run"])
    assert "|offices|create|4|1|1|" in capsys.readouterr().out.replace(" ", "")
    assert not any(tmp_path.iterdir())


def test_replicate_logs_successful_and_failed_attempts(spark, odd_dir, tmp_path):
    args = [
        "replicate",
        "--source",
        odd_dir,
        "--schema",
        "s",
        "--dataset",
        str(tmp_path),
        "--only",
        "offices",
    ]
    args += ["--mode", "error", "--run-log", str(tmp_path / "log")]
    main(args)
    with pytest.raises(SystemExit):
        main(args)
    attempts = ParquetTable(spark, str(tmp_path / "log")).read()
    assert_rows(
        attempts.selectExpr("source_rows", "error_text IS NULL"),
        [(2, True), (None, False)],
    )


def test_sync_table_applies_upserts_and_deletes(spark, odd_dir, tmp_path):
    target = ParquetDataset(spark, str(tmp_path)).table("permits")
    target.overwrite(spark.read.parquet(f"{odd_dir}/permits_prior.parquet"))
    table_args = [
        "--table",
        "permits",
        "--keys",
        "permit_id",
        "--update-column",
        "changed_at",
    ]
    main(
        [
            "sync-table",
            "--source",
            odd_dir,
            "--schema",
            "s",
            "--dataset",
            str(tmp_path),
            *table_args,
            "--sweep",
        ]
    )
    # Permit 4 was deleted from the source. Of the two new permits, only the one with a non-null changed_at is synced.
    assert_rows(target.read().select("permit_id"), zip([1, 2, 3, 2**63 - 1]))


def test_repair_is_noop_after_stream_catches_up(spark, odd_dir, tmp_path):
    main(["stream-issues", "--feed", odd_dir, "--dataset", str(tmp_path)])
    tables = IssueTables(spark, str(tmp_path))
    files_before = sorted(tables.read().inputFiles())
    main(["sync-issues", "--feed", odd_dir, "--dataset", str(tmp_path), "--repair"])
    assert tables.names() and sorted(tables.read().inputFiles()) == files_before


def test_sync_issues_loads_and_exports_project(spark, odd_dir, tmp_path):
    export_args = ["--export", "A=cli_export", "--format", "parquet"]
    filter_args = [
        "--projects",
        "A",
        "--exclude-types",
        "Épopée",
        "--exclude-fields",
        "Description",
    ]
    main(
        [
            "sync-issues",
            "--feed",
            odd_dir,
            "--dataset",
            str(tmp_path),
            *filter_args,
            *export_args,
        ]
    )
    tables = IssueTables(spark, str(tmp_path))
    assert tables.names() == [("A", "Anomalie"), ("A", "Sous_tache_subtask")]
    assert "Description" not in tables.read().columns
    assert (
        spark.table("cli_export.Anomalie").count()
        == tables.table("A", "Anomalie").count()
    )


def test_query_writes_its_result(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "schema_delta",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "table_id",
        "added",
        "removed",
        "drifted",
    ]


def test_describe_prints_query_descriptions(capsys):
    main(["describe"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(queries.get_query_registry())
    main(["describe", "snapshot_diff"])
    assert "changed_columns" in capsys.readouterr().out
