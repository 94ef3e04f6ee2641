"""Command-line interface. Each subcommand has a function that adds its options and a handler that runs it."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from quayside import queries
from quayside.functions.times import TRACKER_OFFSET, TRACKER_ZONE
from quayside.plans.inventory import build_inventory
from quayside.plans.issue_export import export_tables
from quayside.plans.issue_sync import SyncSettings, repair_issues, sync_issues
from quayside.plans.replication import (
    LIGHT_COPY_SETTINGS,
    CopySettings,
    ReplicationError,
    copy_schema,
)
from quayside.plans.run_log import record_run
from quayside.plans.table_sync import propagate_deletes, sync_table
from quayside.reports.catalogs import plan_overwrites
from quayside.session import MAX_METADATA_ROWS
from quayside.sinks.catalog import CatalogDataset
from quayside.sinks.connector import ConnectorDataset, build_connector_options
from quayside.sinks.issue_tables import CatalogIssueTables, IssueTables
from quayside.sinks.parquet import ParquetDataset, ParquetTable
from quayside.sinks.target import Dataset, ModifiedTimeLookup
from quayside.sinks.writer import SAVE_MODES
from quayside.sources.folder import BATCH_BYTES, read_table, stream_table
from quayside.sources.issues import IssueSource, LandedFeedSource, LandedPagesSource
from quayside.sources.relational import RelationalSource, open_source
from quayside.sources.tracker import Tracker
from quayside.sources.tracker_client import TrackerClient
from quayside.streaming.runner import await_all
from quayside.streaming.upserts import upsert_issues

# Read secrets from the environment, since command-line arguments are visible to every user on the machine.
PASSWORD_ENV_VAR = "QUAYSIDE_SOURCE_PASSWORD"
TOKEN_ENV_VAR = "QUAYSIDE_TRACKER_TOKEN"


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("quayside").getOrCreate()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no =")
    return key, value


def _add_database_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="a database address, or a folder of Parquet exports",
    )
    add(
        "--user",
        help=f"the database account; its password is read from ${PASSWORD_ENV_VAR}",
    )
    add("--schema", required=True, help="the schema or owner")
    add("--connections", type=int, default=8, help="parallel reads of one table")
    add(
        "--split",
        nargs="+",
        default=[],
        type=_parse_key_value,
        metavar="TABLE=COLUMN",
        help="read in ranges of that column",
    )


def _open_database(spark: SparkSession, options: Namespace) -> RelationalSource:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return open_source(
        spark,
        options.source,
        connections=options.connections,
        split_columns=dict(options.split),
        options={key: value for key, value in credentials.items() if value},
    )


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        help="write to a catalog namespace in this Spark format, instead of to a folder",
    )
    parser.add_argument(
        "--bucket",
        help="with --format: the connector loads through this temporary bucket",
    )
    parser.add_argument(
        "--modified-sql",
        metavar="SQL",
        help="with --format: asks when :table_id last changed",
    )


def _build_modified_time_lookup(
    spark: SparkSession, options: Namespace
) -> ModifiedTimeLookup | None:
    def get_modified_time(table_id: str) -> datetime | None:
        row = spark.sql(options.modified_sql, args={"table_id": table_id}).first()
        return row and row[0]

    return get_modified_time if options.modified_sql else None


def _open_warehouse(spark: SparkSession, dataset: str, options: Namespace) -> Dataset:
    if options.format:
        lookup = _build_modified_time_lookup(spark, options)
        return CatalogDataset(
            spark,
            dataset,
            options.format,
            build_connector_options(options.bucket),
            modified_at=lookup,
        )
    return ParquetDataset(spark, dataset)


def _add_issue_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--dataset", required=True, help="the folder of the type tables")
    add("--projects", nargs="+", metavar="KEY", help="by default all")
    add("--exclude-fields", nargs="+", default=[], metavar="COLUMN")
    add("--exclude-types", nargs="+", default=[], metavar="TYPE")
    add(
        "--schema-per-type",
        action="store_true",
        help="infer each type's schema from its own records",
    )
    add(
        "--offset",
        default=TRACKER_OFFSET,
        help="rewrite the times at this offset, or at any, as UTC",
    )


def _build_sync_settings(options: Namespace, **kwargs) -> SyncSettings:
    return SyncSettings(
        projects=options.projects,
        exclude_fields=options.exclude_fields,
        exclude_types=options.exclude_types,
        schema_per_type=options.schema_per_type,
        offset=None if options.offset == "any" else options.offset,
        **kwargs,
    )


def _add_replicate_options(parser: ArgumentParser) -> None:
    _add_database_options(parser)
    _add_warehouse_options(parser)
    add = parser.add_argument
    add("--dataset", required=True, help="the folder or namespace of the copies")
    add("--mode", choices=SAVE_MODES, default="overwrite")
    add("--exclude", nargs="+", default=[], metavar="TABLE", help="tables to leave out")
    add(
        "--only",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="copy just these; cancels --exclude",
    )
    add(
        "--staging",
        metavar="FOLDER",
        help="put each table down here before touching its target",
    )
    add("--decimals", choices=["float", "double", "exact"], default="float")
    add(
        "--tables-at-once",
        type=int,
        default=CopySettings.tables_at_once,
        help="each with its own connections",
    )
    add(
        "--light",
        action="store_true",
        help="no binary columns, no checks, stop at the first failure",
    )
    add("--run-log", metavar="FOLDER", help="a table to which each attempt is added")
    add_exclusive = parser.add_mutually_exclusive_group().add_argument
    add_exclusive(
        "--dry-run",
        action="store_true",
        help="only show what an overwrite would do to each table",
    )
    add_exclusive(
        "--by-table-id",
        action="store_true",
        help="hand DATASET.TABLE to the format's writer, without a catalog",
    )


def _replicate(options: Namespace) -> None:
    """Copy the tables of a schema or owner."""
    spark = _get_spark_session()
    settings = replace(
        LIGHT_COPY_SETTINGS if options.light else CopySettings(),
        mode=options.mode,
        staging=options.staging,
        tables_at_once=options.tables_at_once,
        decimals_as=None if options.decimals == "exact" else options.decimals,
    )
    source = _open_database(spark, options)
    dataset = _open_warehouse(spark, options.dataset, options)
    if options.by_table_id:
        if not (options.format and options.modified_sql):
            raise SystemExit("--by-table-id needs --format and --modified-sql")
        lookup = _build_modified_time_lookup(spark, options)
        dataset = ConnectorDataset(
            options.dataset,
            options.format,
            lookup,
            build_connector_options(options.bucket),
        )
    if options.dry_run:
        plan_df = plan_overwrites(
            *build_inventory(spark, source, options.schema, dataset),
            options.exclude,
            options.only,
        )
        plan_df.drop("table_id", "source_name").orderBy("table_name").show(
            MAX_METADATA_ROWS, truncate=False
        )
        return
    report = copy_schema(
        spark, source, options.schema, dataset, settings, options.exclude, options.only
    )
    if options.run_log:
        record_run(spark, report, ParquetTable(spark, options.run_log), options.source)
    if report.failed_tables:
        raise SystemExit(str(ReplicationError(report)))


def _add_sync_table_options(parser: ArgumentParser) -> None:
    _add_database_options(parser)
    _add_warehouse_options(parser)
    add = parser.add_argument
    add("--table", required=True)
    add("--dataset", required=True, help="the folder or namespace of the copies")
    add(
        "--keys",
        required=True,
        nargs="+",
        metavar="COLUMN",
        help="the columns that identify a row",
    )
    add(
        "--update-column",
        required=True,
        metavar="COLUMN",
        help="the time of a row's last change",
    )
    add(
        "--sweep",
        action="store_true",
        help="also delete the rows that the source no longer has",
    )


def _sync_table(options: Namespace) -> None:
    """Sync one replicated table by key."""
    spark = _get_spark_session()
    source_df = _open_database(spark, options).read(options.schema, options.table)
    target = _open_warehouse(spark, options.dataset, options).table(options.table)
    sync_table(source_df, target, options.keys, options.update_column)
    if options.sweep:
        propagate_deletes(source_df, target, options.keys)


def _add_sync_issues_options(parser: ArgumentParser) -> None:
    add_source = parser.add_mutually_exclusive_group(required=True).add_argument
    add_source(
        "--tracker",
        metavar="URL",
        help=f"a running tracker; its token is read from ${TOKEN_ENV_VAR}",
    )
    add_source(
        "--feed", metavar="FOLDER", help="landed records, beside the two dictionaries"
    )
    add_source(
        "--pages",
        metavar="FOLDER",
        help="landed search responses, beside the two dictionaries",
    )
    _add_issue_options(parser)
    add_mode = parser.add_mutually_exclusive_group().add_argument
    add_mode(
        "--full", action="store_true", help="ignore the cursors and replace the tables"
    )
    add_mode(
        "--repair",
        action="store_true",
        help="ignore the cursors and replace only the issues that differ",
    )
    add_mode(
        "--lookback-hours",
        type=float,
        default=0,
        help="start this long before the cursors",
    )
    add = parser.add_argument
    add("--connections", type=int, default=8, help="parallel requests to the tracker")
    add(
        "--zone",
        default=TRACKER_ZONE,
        help="the time zone that the tracker searches in",
    )
    add(
        "--catalog",
        metavar="FORMAT",
        help="keep the tables in the namespace --dataset, in this Spark format",
    )
    add(
        "--export",
        nargs="+",
        default=[],
        type=_parse_key_value,
        metavar="KEY=DATASET",
        help="then copy a project's tables there",
    )
    _add_warehouse_options(parser)


def _open_issue_source(spark: SparkSession, options: Namespace) -> IssueSource:
    if options.tracker:
        client = TrackerClient(options.tracker, os.environ.get(TOKEN_ENV_VAR, ""))
        return Tracker(spark, client, options.connections, options.zone)
    return (
        LandedFeedSource.in_folder(spark, options.feed)
        if options.feed
        else LandedPagesSource.in_folder(spark, options.pages)
    )


def _sync_issues(options: Namespace) -> None:
    """Sync the issue tables from the source."""
    spark = _get_spark_session()
    source = _open_issue_source(spark, options)
    if options.catalog:
        tables = CatalogIssueTables(
            CatalogDataset(spark, options.dataset, options.catalog)
        )
    else:
        tables = IssueTables(spark, options.dataset)
    settings = _build_sync_settings(
        options, full=options.full, lookback=timedelta(hours=options.lookback_hours)
    )
    sync_fn = repair_issues if options.repair else sync_issues
    sync_fn(source, tables, settings)
    for project, dataset in options.export:
        export_tables(
            tables,
            source.types([project]),
            _open_warehouse(spark, dataset, options),
            [project],
        )


def _add_stream_issues_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        required=True,
        metavar="FOLDER",
        help="landing records, beside the two dictionaries",
    )
    _add_issue_options(parser)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "5 minutes"; by default catch up and stop',
    )
    parser.add_argument(
        "--batch-gib",
        type=int,
        default=BATCH_BYTES >> 30,
        help="how much one batch reads",
    )


def _stream_issues(options: Namespace) -> None:
    """Upsert streaming records into the issue tables, including late-arriving records."""
    spark = _get_spark_session()
    feed_df = stream_table(
        spark, options.feed, LandedFeedSource.table_name, options.batch_gib << 30
    )
    fields_df, types_df = (
        read_table(spark, options.feed, name)
        for name in ("tracker_fields", "issue_types")
    )
    tables = IssueTables(spark, options.dataset)
    settings = _build_sync_settings(options)
    await_all(
        upsert_issues(
            feed_df,
            tables,
            fields_df,
            types_df,
            f"{tables.path}/checkpoint",
            settings,
            options.every,
        )
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(queries.get_query_registry()),
        metavar="NAME",
        help="see the describe command",
    )
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; by default its top is shown",
    )


def _run_query(options: Namespace) -> None:
    """Run a built-in report or job on a directory of landed tables."""
    result_df = queries.get_query_registry()[options.name](
        _get_spark_session(), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _add_describe_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        nargs="?",
        choices=sorted(queries.get_query_registry()),
        metavar="NAME",
        help="by default all",
    )


def _describe_queries(options: Namespace) -> None:
    """List the built-in queries, or describe the output of one query."""
    docstrings = {
        name: inspect.getdoc(query)
        for name, query in queries.get_query_registry().items()
    }
    summaries = (f"{name}: {text.splitlines()[0]}" for name, text in docstrings.items())
    print(docstrings[options.name] if options.name else "\n".join(summaries))


_COMMANDS = {
    "replicate": (_add_replicate_options, _replicate),
    "sync-table": (_add_sync_table_options, _sync_table),
    "sync-issues": (_add_sync_issues_options, _sync_issues),
    "stream-issues": (_add_stream_issues_options, _stream_issues),
    "query": (_add_query_options, _run_query),
    "describe": (_add_describe_options, _describe_queries),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "quayside", description="Load operational data into analytics tables."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (add_options, handler) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    options.run(options)
