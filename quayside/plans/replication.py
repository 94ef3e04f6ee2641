"""Snapshot replication: copy full tables from a relational schema into a dataset."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession

from quayside.operators.columns import cast_decimals, drop_columns_by_type
from quayside.session import collect_metadata, run_concurrently
from quayside.sinks.confirm import UnconfirmedWriteError, WriteCheck
from quayside.sinks.connector import ConnectorDataset, ConnectorTable
from quayside.sinks.parquet import ParquetDataset
from quayside.sinks.target import Dataset, Target
from quayside.sinks.writer import WriteResult, WriteSettings, write_table
from quayside.sources.discovery import select_tables
from quayside.sources.relational import RelationalSource, open_source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopySettings(WriteSettings):
    """Write settings extended with options for copying tables.

    Columns with a type in `drop_types` are dropped, and top-level decimals are cast to `decimals_as`.
    Up to `tables_at_once` tables are copied concurrently, largest first. With `stop_on_failure`,
    tables are copied sequentially in name order, and the rest are skipped after the first failure.
    """

    drop_types: Collection[str] = ()
    decimals_as: str | None = "float"
    tables_at_once: int = 4
    stop_on_failure: bool = False


# Lightweight preset for development: drop binary columns, skip write checks and fail fast.
LIGHT_COPY_SETTINGS = CopySettings(
    drop_types=("binary",), piece_bytes=None, confirmation=None, stop_on_failure=True
)


@dataclass(frozen=True)
class TableOutcome:
    """Outcome of copying one table.

    `status` is ok (with `result`), failed (with `error`) or skipped. `check` is the last write check.
    """

    table_name: str
    status: str
    result: WriteResult | None = None
    error: str | None = None
    check: WriteCheck | None = None
    size_bytes: int | None = None
    started_at: datetime | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class ReplicationReport:
    schema: str
    settings: CopySettings
    outcomes: list[TableOutcome]

    @property
    def copied_tables(self) -> list[str]:
        return [
            outcome.table_name for outcome in self.outcomes if outcome.status == "ok"
        ]

    @property
    def failed_tables(self) -> list[str]:
        """Names of the failed tables, usable as the allow-list for a retry."""
        return [
            outcome.table_name
            for outcome in self.outcomes
            if outcome.status == "failed"
        ]


class ReplicationError(RuntimeError):
    def __init__(self, report: ReplicationReport):
        super().__init__(
            f"Could not copy {len(report.failed_tables)} table(s): {', '.join(report.failed_tables)}"
        )
        self.report = report


def adapt_types(df: DataFrame, settings: CopySettings = CopySettings()) -> DataFrame:
    """Drop columns of excluded types and cast decimals according to `settings`."""
    return cast_decimals(
        drop_columns_by_type(df, settings.drop_types), settings.decimals_as
    )


def copy_table(
    df: DataFrame,
    target: Target | ConnectorTable,
    settings: CopySettings = CopySettings(),
    size_bytes: int | None = None,
) -> WriteResult:
    """Copy one table: convert types, split by size, recreate the target on schema drift, write and confirm.

    The result reports the number of rows copied and any columns added or removed.
    """
    return write_table(adapt_types(df, settings), target, settings, size_bytes)


def _copy_until_failure(
    attempt_copy: Callable[[Row], TableOutcome], tables: list[Row]
) -> list[TableOutcome]:
    outcomes: list[TableOutcome] = []
    for table in sorted(tables, key=attrgetter("table_name")):
        should_skip = outcomes and outcomes[-1].status != "ok"
        outcomes.append(
            TableOutcome(table.table_name, "skipped")
            if should_skip
            else attempt_copy(table)
        )
    return outcomes


def copy_schema(
    spark: SparkSession,
    source: RelationalSource | str,
    schema: str,
    dataset: Dataset | ConnectorDataset | str,
    settings: CopySettings = CopySettings(),
    exclude: Collection[str] = (),
    only: Collection[str] = (),
) -> ReplicationReport:
    """Copy the selected tables and report each outcome. A failed copy leaves its existing target intact."""
    source = open_source(spark, source)
    dataset = ParquetDataset(spark, dataset) if isinstance(dataset, str) else dataset
    dataset.create()
    tables_df = select_tables(source.tables(schema), exclude, only).select(
        "table_name", "size_bytes"
    )
    tables = collect_metadata(tables_df, f"tables in {schema}")

    def attempt_copy(table: Row) -> TableOutcome:
        name = table.table_name
        started_at = datetime.now(UTC)
        try:
            result = copy_table(
                source.read(schema, name),
                dataset.table(name),
                settings,
                table.size_bytes,
            )
            outcome = TableOutcome(name, "ok", result, check=result.check)
        except Exception as error:
            log.error("Could not copy %s.%s: %s", schema, name, error)
            check = error.check if isinstance(error, UnconfirmedWriteError) else None
            outcome = TableOutcome(
                name, "failed", error=f"{type(error).__name__}: {error}", check=check
            )
        elapsed_seconds = (datetime.now(UTC) - started_at).total_seconds()
        return replace(
            outcome,
            size_bytes=table.size_bytes,
            started_at=started_at,
            seconds=elapsed_seconds,
        )

    if settings.stop_on_failure:
        outcomes = _copy_until_failure(attempt_copy, tables)
    else:
        largest_first = sorted(
            tables, key=lambda table: table.size_bytes or 0, reverse=True
        )
        outcomes = run_concurrently(
            spark, attempt_copy, largest_first, settings.tables_at_once
        )
    return ReplicationReport(
        schema, settings, sorted(outcomes, key=attrgetter("table_name"))
    )


def replicate_schema(
    spark: SparkSession,
    source: RelationalSource | str,
    schema: str,
    dataset: Dataset | ConnectorDataset | str,
    *,
    exclude: Collection[str] = (),
    only: Collection[str] = (),
    settings: CopySettings = CopySettings(),
    **overrides,
) -> ReplicationReport:
    """Copy a PostgreSQL schema, an Oracle owner's tables or a directory of exports into `dataset`.

    As strings, `source` is a database URL or a directory and `dataset` is a directory. Both also
    accept objects, such as a `CatalogDataset` or `ConnectorDataset` for `dataset`. `exclude` and
    `only` are a deny-list and an allow-list of table names. `overrides` replace individual
    `settings`, such as `mode="append"` or `staging=folder`; pass `settings=LIGHT_COPY_SETTINGS` for
    a development copy. If any tables fail, a single `ReplicationError` listing them is raised at
    the end of the run.
    """
    report = copy_schema(
        spark, source, schema, dataset, replace(settings, **overrides), exclude, only
    )
    if report.failed_tables:
        raise ReplicationError(report)
    return report
