"""Tests for schema replication from a folder and, over JDBC, from Spark's embedded Derby database."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from quayside.functions.names import sql_identifier
from quayside.plans.inventory import build_inventory
from quayside.plans.replication import (
    LIGHT_COPY_SETTINGS,
    CopySettings,
    ReplicationError,
    copy_schema,
    replicate_schema,
)
from quayside.plans.run_log import get_logged_tables, record_run
from quayside.plans.table_sync import propagate_deletes, sync_table
from quayside.reports import catalogs, copy_log
from quayside.session import create_local_df
from quayside.sinks.parquet import ParquetDataset, ParquetTable
from quayside.sources.dialects import DERBY, ORACLE, POSTGRESQL, get_dialect
from quayside.sources.discovery import select_tables
from quayside.sources.folder import FolderSource
from quayside.sources.jdbc import JdbcSource, sql_literal
from quayside.sources.relational import open_source
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def exports(spark, tmp_path):
    """Create an export folder with valid tables a, c and d and an unreadable table b."""
    folder = tmp_path / "exports"
    for name in "acd":
        spark.sql("SELECT 1 AS id, 2.50 AS fee, X'01' AS seal").write.parquet(
            str(folder / f"{name}.parquet")
        )
    # Synthetic, deliberately corrupt file.
    (folder / "b.parquet").write_text("not Parquet")
    return str(folder)


@pytest.fixture
def dataset(spark, tmp_path):
    return ParquetDataset(spark, str(tmp_path / "dataset"))


def get_table_statuses(report):
    return {outcome.table_name: outcome.status for outcome in report.outcomes}


def test_failed_table_keeps_existing_data_and_does_not_block_others(
    spark, exports, dataset
):
    dataset.table("b").overwrite(spark.range(1))
    with pytest.raises(ReplicationError, match=r"1 table\(s\): b") as exc_info:
        replicate_schema(spark, exports, "any", dataset.path, exclude=["d"])
    assert get_table_statuses(exc_info.value.report) == {
        "a": "ok",
        "b": "failed",
        "c": "ok",
    }
    assert dataset.table("c").read().dtypes == [
        ("id", "int"),
        ("fee", "float"),
        ("seal", "binary"),
    ]
    assert_rows(dataset.table("b").read(), [(0,)])
    assert not dataset.table("d").exists()


def test_light_copy_drops_binary_columns_and_fails_fast(spark, exports, dataset):
    with pytest.raises(ReplicationError) as exc_info:
        replicate_schema(spark, exports, "any", dataset, settings=LIGHT_COPY_SETTINGS)
    assert get_table_statuses(exc_info.value.report) == {
        "a": "ok",
        "b": "failed",
        "c": "skipped",
        "d": "skipped",
    }
    assert_rows(dataset.table("a").read(), [(1, 2.5)])


def test_overwrite_is_idempotent_and_append_duplicates_rows(
    spark, exports, dataset, tmp_path
):
    for mode, n_rows in [("overwrite", 1), ("overwrite", 1), ("append", 2)]:
        replicate_schema(
            spark,
            exports,
            "any",
            dataset,
            only=["a"],
            mode=mode,
            staging=str(tmp_path / "staging"),
        )
        assert dataset.table("a").read().count() == n_rows


def test_export_size_is_lower_bound_for_stale_catalog_size(spark, exports):
    catalog_rows = [
        ("s", "a", 1),
        ("s", "c", None),
        ("s", "d", 10**9),
        ("s", "unexported", 1),
    ]
    catalog_df = create_local_df(
        spark, catalog_rows, "table_schema string, table_name string, size_bytes bigint"
    )
    sizes = dict(
        FolderSource(spark, exports, catalog_df)
        .tables("s")
        .select("table_name", "size_bytes")
        .collect()
    )
    assert sizes.pop("a") > 100
    assert sizes == {"c": None, "d": 10**9, "unexported": 1}


def test_catalog_reports_use_source_and_target_inventory(spark, exports, dataset):
    dataset.table("a").overwrite(spark.sql("SELECT 1L AS ID, 2.5F AS fee, X'' AS seal"))
    dataset.table("c").overwrite(spark.sql("SELECT 1 AS id, 'd' AS desk"))
    tables_df, columns_df = build_inventory(
        spark, FolderSource(spark, exports), "any", dataset
    )
    actions_df = catalogs.plan_overwrites(tables_df, columns_df).select(
        "table_name", "action", "n_casts"
    )
    assert_rows(
        actions_df,
        [
            ("a", "overwrite", 1),
            ("b", "unreadable", 0),
            ("c", "recreate", 1),
            ("d", "create", 1),
        ],
    )
    assert_rows(
        catalogs.detect_type_drift(columns_df).drop("table_id"),
        [("id", "int", "bigint", True, False)],
    )


def test_copy_log_reports_use_recorded_runs(spark, exports, dataset, tmp_path):
    run_log = ParquetTable(spark, str(tmp_path / "log"))
    record_run(
        spark, copy_schema(spark, exports, "any", dataset, only=["a", "b"]), run_log
    )
    spark.range(5).write.mode("overwrite").parquet(f"{exports}/a.parquet")
    record_run(
        spark,
        copy_schema(
            spark, exports, "any", dataset, CopySettings(mode="append"), only=["a"]
        ),
        run_log,
    )
    attempts_df = run_log.read()
    runs_df = copy_log.summarize_runs(attempts_df, get_logged_tables(attempts_df))
    assert_rows(
        runs_df.drop("run_id", "started_at"),
        [(2, 1, 1, "b", "failed"), (1, 0, 5, "", "ok")],
    )
    assert_rows(copy_log.audit_overwrites(attempts_df).select("verdict"), [("landed",)])
    assert_rows(
        copy_log.detect_row_count_anomalies(attempts_df).drop("attempt_id", "table_id"),
        [(5, 1, "grown")],
    )


@pytest.mark.parametrize(
    ("exclude", "only", "selected"),
    [
        ([], [], "abc"),
        (["b"], [], "ac"),
        (["B"], [], "abc"),
        ([], ["a", "z"], "a"),
        (["a"], ["a", "b"], "ab"),
    ],
)
def test_allowlist_overrides_denylist(spark, exclude, only, selected):
    rows = [
        ("postgresql", "a", "VIEW"),
        ("postgresql", "b", "BASE TABLE"),
        ("oracle", "c", "BASE TABLE"),
    ]
    schema = "dialect string, table_name string, table_type string"
    catalog_df = create_local_df(spark, [*rows, ("oracle", "z", "VIEW")], schema)
    assert_rows(
        select_tables(catalog_df, exclude, only).select("table_name"), zip(selected)
    )


def test_resolves_dialect_and_source_from_url(spark, tmp_path):
    assert get_dialect("postgresql://host/db") is POSTGRESQL
    assert get_dialect("jdbc:oracle:thin:@host:1521/db") is ORACLE
    assert isinstance(open_source(spark, str(tmp_path)), FolderSource)
    source = open_source(spark, "oracle:thin:@host:1521/db")
    assert (source.url, source.options["fetchsize"]) == (
        "jdbc:oracle:thin:@host:1521/db",
        "10000",
    )
    with pytest.raises(ValueError, match="no known database"):
        open_source(spark, "jdbc:unknown://host")


def test_folder_query_preserves_existing_temp_views(spark, exports):
    spark.range(5).createOrReplaceTempView("a")
    assert_rows(
        FolderSource(spark, exports).query(
            "SELECT a.id, '{x}' FROM a JOIN c USING (id)"
        ),
        [(1, "{x}")],
    )
    assert spark.table("a").count() == 5
    spark.catalog.dropTempView("a")


SCHEMA, LEDGER = "O'Hara", 'fee "ledger"'
ENTRIES = [
    (
        n,
        None if n % 10 == 0 else 7 if n % 3 == 0 else n**8,
        Decimal(n) / 4,
        date(2024, 1, 1 + n % 28),
        " x " * (n % 2),
    )
    for n in range(200)
]


@pytest.fixture(scope="module")
def database(spark):
    """Return the JDBC URL of an in-memory Derby database that also stubs the other dialects' catalog views."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    schema = sql_identifier(SCHEMA)
    ledger = f"{sql_identifier(SCHEMA)}.{sql_identifier(LEDGER)}"
    values = (
        ", ".join("NULL" if value is None else sql_literal(value) for value in row)
        for row in ENTRIES
    )
    statements = [
        f'CREATE TABLE {ledger} ("id" INT, "permit" BIGINT, "fee" DECIMAL(8,2), "day" DATE, "memo" VARCHAR(9))',
        *(f"INSERT INTO {ledger} VALUES ({row})" for row in values),
        f'CREATE VIEW {schema}."select" AS SELECT "id" FROM {ledger} WHERE "id" < 2',
        f"CREATE VIEW keyed.everything AS SELECT * FROM {ledger}",
        'CREATE TABLE keyed.pairs ("memo" VARCHAR(9) NOT NULL, "id" INT NOT NULL, PRIMARY KEY ("id", "memo"))',
        f'INSERT INTO keyed.pairs SELECT "memo", "id" FROM {ledger}',
        'CREATE TABLE other."select" ("id" INT, "changed_at" TIMESTAMP)',
        """INSERT INTO other."select" VALUES (1, '2024-03-01 10:00:00'), (2, '2024-03-01 11:00:00')""",
        "CREATE TABLE information_schema.tables (table_schema VARCHAR(9), table_name VARCHAR(9), table_type CHAR(10))",
        "INSERT INTO information_schema.tables VALUES ('O''Hara', 'select', 'VIEW'), ('other', 'x', 'BASE TABLE')",
        "CREATE TABLE all_tables (owner VARCHAR(9), table_name VARCHAR(9), num_rows INT, avg_row_len INT)",
        "INSERT INTO all_tables VALUES ('HR', 'JOBS', 10, 30), ('HR', 'NEW', NULL, NULL), ('hr', 'other', 1, 1)",
    ]
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return url


def test_replicates_jdbc_schema_with_qualified_quoted_identifiers(
    spark, database, dataset
):
    source = JdbcSource(
        spark, database, connections=3, split_columns={LEDGER: "permit"}
    )
    table_info = {
        row.table_name: (row.table_type, bool(row.size_bytes))
        for row in source.tables(SCHEMA).collect()
    }
    assert table_info == {LEDGER: ("BASE TABLE", True), "select": ("VIEW", False)}
    replicate_schema(spark, source, SCHEMA, dataset)
    assert_rows(
        dataset.table(LEDGER).read(),
        [(n, key, float(fee), *rest) for n, key, fee, *rest in ENTRIES],
    )
    assert_rows(dataset.table("select").read(), [(0,), (1,)])


@pytest.mark.parametrize("split_column", ["id", "permit", "fee", "day"])
def test_range_partitioning_reads_each_row_once_with_bounded_connections(
    spark, database, split_column
):
    df = JdbcSource(spark, database).read_ranges(SCHEMA, LEDGER, split_column, pieces=4)
    assert_rows(df.drop("piece"), ENTRIES)
    partition_sizes = dict(df.groupBy("piece").count().collect())
    assert 3 <= len(partition_sizes) and set(partition_sizes) <= {0, 1, 2, 3}
    assert max(partition_sizes.values()) < len(ENTRIES) / 2


def test_string_split_column_uses_hash_buckets(spark, database):
    # Derby has no hash function. This stub returns null for an empty string, as a hash does for null input.
    dialect = replace(DERBY, bucket_sql="MOD(NULLIF(LENGTH({column}), 0), {buckets})")
    source = JdbcSource(
        spark, database, connections=2, split_columns={LEDGER: "memo"}, dialect=dialect
    )
    df = source.read(SCHEMA, LEDGER)
    assert_rows(df, ENTRIES)
    assert_rows(df.groupBy(spark_partition_id()).count(), [(0, 100), (1, 100)])


@pytest.mark.parametrize(
    "read",
    [
        lambda source: source.read(SCHEMA, LEDGER),
        lambda source: source.read("KEYED", "EVERYTHING"),
        lambda source: source.query("SELECT * FROM keyed.everything"),
    ],
    ids=["table without a key", "view", "query"],
)
def test_read_without_key_uses_all_connections_and_returns_each_row_once(
    spark, database, read
):
    df = read(JdbcSource(spark, database, connections=3))
    assert_rows(df, ENTRIES)
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 0.6 * len(
        ENTRIES
    )


def test_partitions_table_on_discovered_primary_key(spark, database):
    df = JdbcSource(spark, database, connections=4).read("KEYED", "PAIRS")
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.min("id"), F.max("id"), count("*")
    )
    assert_rows(partition_stats_df, [(i, 50 * i, 50 * i + 49, 50) for i in range(4)])


def test_pushes_down_queries_and_filters(spark, database):
    source = JdbcSource(spark, database)
    assert_rows(source.query('SELECT COUNT(*) AS n FROM other."select"'), [(2,)])
    assert "*GreaterThan(id,1)" in get_executed_plan(
        source.read("OTHER", "select").filter("id > 1")
    )


def test_table_size_is_null_when_size_lookup_fails(spark, database):
    source = JdbcSource(
        spark, database, dialect=replace(POSTGRESQL, jdbc_class=DERBY.jdbc_class)
    )
    assert_rows(source.tables(SCHEMA), [("postgresql", SCHEMA, "select", "VIEW", None)])


def test_oracle_lists_tables_and_sizes_by_owner(spark, database):
    source = JdbcSource(
        spark, database, dialect=replace(ORACLE, jdbc_class=DERBY.jdbc_class)
    )
    assert_rows(
        source.tables("HR").select("table_name", "size_bytes"),
        [("JOBS", 300), ("NEW", None)],
    )


def test_sync_table_upserts_only_rows_after_cursor(spark, tmp_path):
    def make_permits_df(*rows):
        parsed_rows = [
            (key, time and datetime.fromisoformat(f"2024-03-10 {time}"), stage)
            for key, time, stage in rows
        ]
        return create_local_df(
            spark, parsed_rows, "id int, changed_at timestamp_ntz, stage string"
        )

    target = ParquetTable(spark, str(tmp_path))
    sync_table(
        make_permits_df((1, "02:00", "old"), (2, "02:30:40", "old"), (3, None, "old")),
        target,
        ["id"],
        "changed_at",
    )
    source_df = make_permits_df(
        (1, "02:30", "missed"),
        (2, "02:30:40", "again"),
        (4, "03:00", "new"),
        (5, None, "missed"),
    )
    sync_table(source_df, target, ["id"], "changed_at")
    assert_rows(
        target.read().select("id", "stage"),
        [(1, "old"), (2, "again"), (3, "old"), (4, "new")],
    )
    last_modified = target.modified()
    sync_table(make_permits_df(), target, ["id"], "changed_at")
    assert target.modified() == last_modified


def test_propagate_deletes_removes_keys_missing_from_source(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path))
    schema = "office int, id int, stage string"
    target.overwrite(
        create_local_df(
            spark,
            [(1, 1, "old"), (1, 2, "old"), (2, 1, "old"), (2, None, "old")],
            schema,
        )
    )
    source_df = create_local_df(spark, [(1, 1, "changed"), (2, 2, "new")], schema)
    propagate_deletes(source_df, target, ["office", "id"])
    assert_rows(target.read(), [(1, 1, "old"), (2, None, "old")])
    last_modified = target.modified()
    propagate_deletes(source_df, target, ["office", "id"])
    assert target.modified() == last_modified
