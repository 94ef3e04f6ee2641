"""Full and incremental loads of tracker issues into one typed table per project and issue type."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from quayside.functions.times import TRACKER_OFFSET
from quayside.operators.cursor import (
    high_water_marks,
    is_after_cursor,
    update_time,
    with_cursor,
)
from quayside.operators.dictionaries import (
    TYPE_KEY,
    column_names,
    map_types_to_tables,
    filter_out_types,
)
from quayside.operators.inference import infer_schemas
from quayside.operators.keyed import join_lookup
from quayside.operators.records import ISSUE_KEY, get_latest_and_rejected
from quayside.operators.shaping import IssueFlattener, normalize_payload
from quayside.scratch import ScratchDir, clearing_scratch
from quayside.session import (
    collect_metadata,
    create_local_df,
    disable_partition_coalescing,
    run_concurrently,
)
from quayside.sinks.target import Target
from quayside.sinks.type_tables import (
    IncomingRows,
    TableGroups,
    TableKey,
    TypeTables,
    tag_of,
)
from quayside.sources.issues import IssueSource

log = logging.getLogger(__name__)

_CURSOR_SCHEMA = "project_key string, cursor timestamp_ntz"
_COUNT_EXPRS = [
    "count_if(reason IS NULL) AS n_changed",
    "count(table_name) AS n_written",
    "count(reason) AS n_rejected",
]


@dataclass(frozen=True)
class SyncSettings:
    """Configuration for an issue sync.

    Attributes:
        projects: Project keys to sync. None syncs all projects.
        exclude_fields: Column names to exclude.
        exclude_types: Display names of the issue types to exclude.
        full: Ignore the cursors and replace the tables. This backfills previously excluded types
            and drops issues deleted at the source.
        lookback: Interval subtracted from each project's cursor to catch late-arriving updates.
        offset: Timestamps ending in this offset are converted to UTC. None converts all offsets.
        update_column: Overrides the field dictionary's name for the update timestamp column.
        schema_per_type: Infer each type's schema from its own records, at the cost of one write
            per type. In a catalog, schemas are always inferred per table.
    """

    projects: Collection[str] | None = None
    exclude_fields: Collection[str] = ()
    exclude_types: Collection[str] = ()
    full: bool = False
    lookback: timedelta = timedelta()
    offset: str | None = TRACKER_OFFSET
    update_column: str | None = None
    schema_per_type: bool = False

    def covers(self, project: str) -> bool:
        return self.projects is None or project in self.projects


@dataclass(frozen=True)
class SyncResult:
    """Counts of changed issues, changed issues routed to a table, and rejected records.

    `tables_written` excludes tables whose stored issues were already identical to the incoming ones.
    """

    n_changed: int
    n_written: int
    n_rejected: int
    tables_written: list[TableKey] = field(default_factory=list, compare=False)


@dataclass(frozen=True)
class StagedBatch:
    """A batch of changes materialized to storage, so multiple steps can use it without rereading the source."""

    rows: DataFrame
    counts: SyncResult

    @property
    def changed(self) -> DataFrame:
        """The latest versions. Excluded or unlisted types have no `table_name`, but their keys are still deleted."""
        return self.rows.filter("reason IS NULL")

    @property
    def routed(self) -> DataFrame:
        return self.rows.filter("table_name IS NOT NULL")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL")

    def without(self, keys: DataFrame) -> StagedBatch:
        """Return a batch that excludes the issue versions matching `keys`."""
        remaining_df = self.changed.join(keys, ISSUE_KEY, "left_anti").unionByName(
            self.rejected
        )
        return StagedBatch(
            remaining_df, SyncResult(*remaining_df.selectExpr(*_COUNT_EXPRS).first())
        )


class IssueLoader:
    """Applies batches of changed issues to the type tables. Used by both scheduled and streaming syncs."""

    def __init__(
        self,
        tables: TypeTables,
        fields: DataFrame,
        types: DataFrame,
        settings: SyncSettings,
    ):
        column_mapping = column_names(fields)
        if settings.update_column:
            column_mapping["updated"] = settings.update_column
        self.tables = tables
        self.settings = settings
        self.shape = IssueFlattener(column_mapping, settings.exclude_fields)
        self.routes = filter_out_types(
            map_types_to_tables(types), settings.exclude_types
        )
        # Grouping column for schema inference: one schema per distinct value.
        self._schema_by = (
            ["tag"]
            if tables.written_apart
            else ["table_name"] if settings.schema_per_type else []
        )

    @contextmanager
    def staged(self, changes: DataFrame) -> Iterator[StagedBatch]:
        """Route and normalize the output of `get_latest_and_rejected`, and stage it until the context exits."""
        is_valid = isnull("reason")
        normalized = when(
            isnotnull("table_name"),
            normalize_payload(col("payload"), self.settings.offset),
        )
        df = join_lookup(changes, self.routes, TYPE_KEY).withColumns(
            {
                "table_name": when(is_valid, col("table_name")),
                "payload": when(is_valid, normalized).otherwise(col("payload")),
            }
        )
        tag = when(isnotnull("table_name"), self.tables.tag())
        df = df.withColumns({"digest": self.shape.digest(col("payload")), "tag": tag})
        with ScratchDir(self.tables.spark, "batch") as scratch:
            # Partition by schema group so each write can prune the other groups' rows.
            with disable_partition_coalescing(df.sparkSession):
                rebalanced_df = (
                    df.hint("rebalance", *self._schema_by) if self._schema_by else df
                )
                staged_df, counts = scratch.hold_and_measure(
                    rebalanced_df,
                    *map(expr, _COUNT_EXPRS),
                    partition_by=self._schema_by,
                )
            yield StagedBatch(staged_df, SyncResult(**counts))

    def apply(
        self, batch: StagedBatch, replace_projects: Collection[str] = ()
    ) -> SyncResult:
        """Commit the deletes and inserts in `batch` together, after truncating `replace_projects`."""
        if batch.counts.n_rejected:
            self.tables.set_aside(batch.rejected)
        result = batch.counts
        if result.n_changed or replace_projects:
            incoming_rows = IncomingRows(
                batch.routed, lambda tables: self._typed(batch.routed, tables)
            )
            tables_written = self.tables.merge(
                batch.changed, incoming_rows, replace_projects, self.settings.covers
            )
            result = replace(result, tables_written=tables_written)
        log.info("%s: %s", self.tables.name, result)
        return result

    def _typed(self, routed_df: DataFrame, tables: set[TableKey]) -> TableGroups:
        """Build the typed warehouse rows for `tables`, as one DataFrame per schema."""
        selected_df = routed_df.filter(
            f"tag IN ({', '.join(repr(tag_of(table)) for table in tables)})"
        )
        schemas = infer_schemas(selected_df, "payload", by=self._schema_by)
        if not self._schema_by:
            return [(tables, self.shape.typed_rows(selected_df, schemas[()]))]
        tables_by_group = defaultdict(set)
        for table in tables:
            tables_by_group[
                tag_of(table) if self.tables.written_apart else table[1]
            ].add(table)

        def parse_group(group_key: str) -> DataFrame:
            group_df = (routed_df if self.tables.written_apart else selected_df).filter(
                col(self._schema_by[0]) == group_key
            )
            return self.shape.typed_rows(group_df, schemas[group_key,])

        return list(
            zip(
                tables_by_group.values(),
                run_concurrently(
                    self.tables.spark, parse_group, tables_by_group, at_once=8
                ),
            )
        )


def _get_stored_states(
    tables: TypeTables, project_filter: Callable[[str], bool], update_column: str
) -> DataFrame:
    """Return the key, type and `updated` timestamp of stored rows in projects matching `project_filter`."""
    return tables.read(
        lambda project, _: project_filter(project),
        lambda df: df.select(
            *ISSUE_KEY,
            "type_name",
            update_time(df.schema, update_column).alias("updated"),
        ),
    )


def _get_cursors(
    tables: TypeTables, projects: Collection[str], update_column: str
) -> dict[str, datetime]:
    """Return the cursor (high-water mark) for each of `projects` that has a stored update timestamp."""
    if not projects:
        return {}
    cursors_df = high_water_marks(
        _get_stored_states(tables, lambda project: project in projects, update_column),
        "updated",
    )
    return dict(
        collect_metadata(
            cursors_df.filter("cursor IS NOT NULL").select("project_key", "cursor"),
            "projects",
        )
    )


@clearing_scratch()
def sync_issues(
    source: IssueSource,
    tables: TypeTables,
    settings: SyncSettings = SyncSettings(),
    account: Target | None = None,
) -> SyncResult:
    """Sync the type tables with the source. The tables are the only state, so a failed run is safe to retry.

    Projects with a stored update timestamp are loaded incrementally: each issue changed since then
    is fully replaced, even if its type changed. All other projects get a full load. `account` is
    overwritten with the number of changed issues per project and type, including types with no table.
    """
    loader = IssueLoader(
        tables, source.fields(), source.types(settings.projects), settings
    )
    tables.recover()
    stored_projects = {
        project for project, _ in tables.names() if settings.covers(project)
    }
    cursors = (
        {}
        if settings.full
        else _get_cursors(tables, stored_projects, loader.shape.update_column)
    )
    start_times = [
        (project, cursor - settings.lookback) for project, cursor in cursors.items()
    ]
    cursors_df = create_local_df(tables.spark, start_times, _CURSOR_SCHEMA)

    records = source.records(settings.projects, cursors_df)
    if cursors:
        records = with_cursor(records, cursors_df).filter(
            isnotnull("reason") | is_after_cursor(col("updated"))
        )
    with loader.staged(get_latest_and_rejected(records)) as batch:
        result = loader.apply(batch, replace_projects=stored_projects - cursors.keys())
        if account:
            account.overwrite(
                batch.changed.groupBy(*TYPE_KEY).agg(count("*").alias("n_issues"))
            )
        return result


def _find_mismatched_keys(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the keys not stored exactly once with the type and update timestamp given in `expected_df`."""
    state_columns = [*ISSUE_KEY, "type_name", "updated"]
    actual_df = stored_df.filter("jira IS NOT NULL")
    weighted_df = expected_df.selectExpr(*state_columns, "1 AS weight").union(
        actual_df.selectExpr(*state_columns, "-1 AS weight")
    )
    count_diffs = weighted_df.groupBy(*state_columns).agg(
        F.sum("weight").alias("balance")
    )
    return count_diffs.filter("balance != 0").select(*ISSUE_KEY).distinct()


@clearing_scratch()
def repair_issues(
    source: IssueSource, tables: TypeTables, settings: SyncSettings = SyncSettings()
) -> SyncResult:
    """Reconcile the tables against the full source, replacing only the issues that differ.

    Fixes drift left by incremental syncs: missed updates, issues deleted at the source or now
    excluded, and duplicate keys. Unlike a full load, it does not convert or rewrite any other issue.
    """
    spark = tables.spark
    loader = IssueLoader(
        tables, source.fields(), source.types(settings.projects), settings
    )
    tables.recover()
    stored_df = _get_stored_states(tables, settings.covers, loader.shape.update_column)
    records = source.records(
        settings.projects, create_local_df(spark, [], _CURSOR_SCHEMA)
    )
    with ScratchDir(spark, "repair") as scratch:
        current_df = scratch.hold(get_latest_and_rejected(records))
        valid_df = current_df.filter("reason IS NULL")
        rejected_df = current_df.filter("reason IS NOT NULL")
        expected_df = join_lookup(valid_df, loader.routes, TYPE_KEY, "left_semi")
        mismatched_keys = scratch.hold(_find_mismatched_keys(expected_df, stored_df))
        # A key with no valid source version has no type, so the batch deletes it and inserts nothing.
        deleted_keys = mismatched_keys.join(valid_df, ISSUE_KEY, "left_anti")
        changes = valid_df.join(mismatched_keys, ISSUE_KEY, "left_semi").unionByName(
            deleted_keys, allowMissingColumns=True
        )
        with loader.staged(changes.unionByName(rejected_df)) as batch:
            return loader.apply(batch)
