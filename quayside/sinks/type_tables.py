"""Maintain one table per project and issue type, and merge batches of changed issues into them.

Each row has an `_issue` struct of routing metadata: `project_key`, `table_name`, `type_name`, the
issue key `jira`, and the content hash `digest`. All other columns are fields of the issue.
Types whose names normalize to the same table name share that table.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnotnull, lower, sha1
from pyspark.sql.types import StructType

from quayside.operators.dictionaries import TYPE_KEY, map_types_to_tables
from quayside.operators.inference import roomy
from quayside.operators.keyed import join_lookup
from quayside.operators.records import ISSUE_KEY
from quayside.operators.schemas import (
    conform_to_schema,
    create_empty_df,
    merge_types,
    union_by_name,
)
from quayside.operators.shaping import ROUTE, ROUTE_COLUMNS, build_route_sql
from quayside.scratch import ScratchDir
from quayside.session import (
    collect_metadata,
    disable_partition_coalescing,
    get_shuffle_partitions,
)
from quayside.sinks.target import Target

# (project_key, table_name)
TableKey = tuple[str, str]

# Groups of tables that share a schema, each paired with a DataFrame of their rows.
TableGroups = list[tuple[set[TableKey], DataFrame]]

_REJECT_KEY = ["fetch_id", "position", "fetched_at"]
_EMPTY_SCHEMA = StructType()

# Metrics for up to this many scans add only a few kilobytes to each task result.
_SCAN_COALESCE_THRESHOLD = 8


@dataclass(frozen=True)
class IncomingRows:
    """Rows to insert. `routes` holds their `ROUTE_COLUMNS` and `digest`; `typed` returns full rows for given tables."""

    routes: DataFrame
    typed: Callable[[set[TableKey]], TableGroups]


@dataclass(frozen=True)
class RewritePlan:
    """The new contents of `tables`: retained rows (`stay`) and new rows (`added`), conformed to `schema`.

    When `stay` is set, `deleted` holds the keys of the rows to remove.
    """

    tables: set[TableKey]
    schema: StructType
    stay: DataFrame | None
    added: DataFrame | None
    deleted: DataFrame | None = None

    def rows(self, spark: SparkSession) -> DataFrame:
        dfs = [
            conform_to_schema(df, self.schema)
            for df in (self.stay, self.added)
            if df is not None
        ]
        return union_by_name(dfs or [create_empty_df(spark, self.schema)])


def tag_of(table: TableKey) -> str:
    """Return a path-safe hash of the table key."""
    return hashlib.sha1("/".join(table).encode(), usedforsecurity=False).hexdigest()


def with_route_columns(df: DataFrame) -> DataFrame:
    """Replace the routing struct with top-level `ROUTE_COLUMNS`, overwriting any columns of the same name."""
    return df.withColumns(
        {name: col(f"{ROUTE}.{name}") for name in ROUTE_COLUMNS}
    ).drop(ROUTE)


class TypeTables(ABC):
    """A dataset's issue type tables, plus its `quarantine` and streaming `ledger`. Supports one writer at a time."""

    spark: SparkSession
    name: str
    quarantine: Target
    ledger: Target

    # Whether each table is written by a separate job, and so can have its own schema at no extra cost.
    written_apart = False
    ignores_case = False

    @abstractmethod
    def _schemas(
        self, table_filter: Callable[[str, str], bool]
    ) -> dict[TableKey, StructType]:
        """Return the schema of each matching table. Equal schemas share one object when that is cheap to detect."""

    @abstractmethod
    def _scan(self, tables: set[TableKey], schema: StructType) -> DataFrame:
        """Read tables that share a schema."""

    @abstractmethod
    def _publish(self, plans: list[RewritePlan]) -> None:
        """Apply the rewrite plans. A failure while writing the new data leaves all tables unchanged."""

    def recover(self) -> None:
        """Complete an interrupted write if readers would otherwise see partial results."""

    def names(self) -> list[TableKey]:
        """Return (project_key, table_name) for every table, including empty ones."""
        return sorted(self._schemas(lambda *_: True))

    def stored(
        self,
        table_filter: Callable[[str, str], bool] = lambda *_: True,
        each: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read rows as stored from the tables whose project and name match `table_filter`.

        `each` transforms every scan before tables with different schemas are unioned. Selecting a few
        columns there is much cheaper than merging the full schemas.
        """
        scans = [
            self._scan(tables, schema)
            for tables, schema in _group_by_schema(self._schemas(table_filter))
        ]
        empty_df = self.spark.range(0).selectExpr(
            *(f"string(NULL) AS {name}" for name in ROUTE_COLUMNS), "id AS digest"
        )
        return _union_scans(
            [
                each(scan)
                for scan in scans or [empty_df.selectExpr(build_route_sql(), "jira")]
            ]
        )

    def read(
        self,
        table_filter: Callable[[str, str], bool] = lambda *_: True,
        each: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the `stored` rows with `with_route_columns` applied, for cross-table queries."""
        return self.stored(table_filter, lambda df: each(with_route_columns(df)))

    def table(self, project_key: str, table_name: str) -> DataFrame:
        """Read a single table as stored."""
        table_key = project_key, table_name.lower() if self.ignores_case else table_name
        return self.stored(lambda *table: table == table_key)

    def tag(self, prefix: str = "") -> Column:
        """Return a column computing `tag_of` for each row's target table, from the routing columns under `prefix`."""
        return sha1(concat_ws("/", f"{prefix}project_key", self._table_name(prefix)))

    def restore(self, export_df: DataFrame, types_df: DataFrame) -> None:
        """Overwrite all tables from an export, routing each row by its `type_name`.

        Rows whose type is no longer in `types_df` are kept in a table named after that type.
        """
        export_types_df = export_df.select(
            "project_key", col("type_name").alias("name")
        ).distinct()
        with ScratchDir(self.spark, "restore") as scratch:
            routes_df = scratch.hold(
                map_types_to_tables(
                    export_types_df.join(types_df, export_types_df.columns, "left")
                )
            )
            tables = set(
                map(
                    tuple,
                    collect_metadata(
                        routes_df.select("project_key", self._table_name()), "tables"
                    ),
                )
            )
            routed_df = join_lookup(export_df, routes_df, TYPE_KEY).withColumn(
                ROUTE, expr(build_route_sql("bigint(NULL)"))
            )
            issues_df = routed_df.drop("project_key", "table_name", "type_name")
            if self.written_apart:
                staged_df = _stage_by_table(
                    issues_df.withColumn("_table", self.tag(f"{ROUTE}.")), scratch
                )
                groups = [
                    (
                        {table},
                        staged_df.filter(col("_table") == tag_of(table)).drop("_table"),
                    )
                    for table in tables
                ]
            else:
                groups = [(tables, issues_df)] if tables else []
            groups_to_truncate = _group_by_schema(
                self._schemas(lambda *table: table not in tables)
            )
            self._publish(
                [RewritePlan(group, df.schema, None, df) for group, df in groups]
                + [
                    RewritePlan(group, schema, None, None)
                    for group, schema in groups_to_truncate
                ]
            )

    def merge(
        self,
        delete: DataFrame,
        incoming: IncomingRows | None = None,
        truncate_projects: Collection[str] = (),
        project_filter: Callable[[str], bool] = lambda _: True,
    ) -> list[TableKey]:
        """Empty `truncate_projects`, delete the issues in `delete`, and insert `incoming` in one operation.

        Only projects matching `project_filter` are scanned. Only tables whose contents would change are
        written, and their keys are returned. Rows with a null key are never deleted by key.
        """
        schemas = self._schemas(lambda project, _: project_filter(project))
        with ScratchDir(self.spark, "merge") as scratch:
            deleted_df = (
                self._leaving(schemas, delete, truncate_projects, scratch)
                if schemas
                else None
            )
            changed_tables = self._changing(deleted_df, incoming)
            insert_tables = {
                table for table, has_inserts in changed_tables.items() if has_inserts
            }
            groups = [
                *(incoming.typed(insert_tables) if insert_tables else []),
                (changed_tables.keys() - insert_tables, None),
            ]
            self._publish(
                [
                    plan
                    for group in groups
                    for plan in self._rewrites(
                        *group, schemas, deleted_df, truncate_projects
                    )
                ]
            )
        return sorted(changed_tables)

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Append rejected records to the quarantine table, skipping any that are already there."""
        rejected_df = rejected_df.select(
            "project_key", *_REJECT_KEY, "reason", "payload"
        )
        if self.quarantine.exists():
            quarantined_df = self.quarantine.read()
            join_condition = [
                rejected_df[name].eqNullSafe(quarantined_df[name])
                for name in _REJECT_KEY
            ]
            rejected_df = rejected_df.join(quarantined_df, join_condition, "left_anti")
            if rejected_df.isEmpty():
                return
        self.quarantine.append(rejected_df.hint("rebalance"))

    def _table_name(self, prefix: str = "") -> Column:
        name = col(f"{prefix}table_name")
        return lower(name) if self.ignores_case else name

    def _leaving(
        self,
        schemas: dict[TableKey, StructType],
        delete: DataFrame,
        truncate_projects: Collection[str],
        scratch: ScratchDir,
    ) -> DataFrame:
        """Return the routing metadata of the rows to delete, with a row count (`n_rows`) and table tag (`_table`)."""
        # Materialize the keys so Spark knows their size and, if small, broadcasts them instead of shuffling stored rows.
        keys_df = scratch.hold(_select_deleted_keys(delete))
        stored_df = _union_scans(
            [
                self._scan(tables, schema).select(ROUTE)
                for tables, schema in _group_by_schema(schemas)
            ]
        )
        is_deleted = isnotnull("deleted_jira") | col(f"{ROUTE}.project_key").isin(
            list(truncate_projects)
        )
        routes_df = (
            stored_df.join(
                keys_df, _build_key_join_condition(stored_df, keys_df), "left"
            )
            .filter(is_deleted)
            .select(f"{ROUTE}.*")
        )
        deleted_df = (
            routes_df.groupBy(*routes_df.columns)
            .agg(count("*").alias("n_rows"))
            .withColumn("_table", self.tag())
        )
        return (
            _stage_by_table(deleted_df, scratch)
            if self.written_apart
            else scratch.hold(deleted_df)
        )

    def _changing(
        self, deleted_df: DataFrame | None, incoming: IncomingRows | None
    ) -> dict[TableKey, bool]:
        """Map each table whose deletes and inserts do not cancel out to whether it has incoming rows."""
        deltas = (
            [incoming.routes.selectExpr(*ROUTE_COLUMNS, "digest", "1 AS weight")]
            if incoming
            else []
        )
        if deleted_df is not None:
            deltas.append(
                deleted_df.selectExpr(*ROUTE_COLUMNS, "digest", "-n_rows AS weight")
            )
        if not deltas:
            return {}
        tables_df = (
            union_by_name(deltas)
            .groupBy(*ROUTE_COLUMNS, "digest")
            .agg(
                expr("sum(weight) != 0 AS differs"), expr("max(weight) > 0 AS arrives")
            )
            .groupBy("project_key", self._table_name().alias("name"))
            .agg(F.max("differs").alias("differs"), F.max("arrives").alias("arrives"))
        )
        return {
            (row.project_key, row.name): row.arrives
            for row in collect_metadata(tables_df.filter("differs"), "tables")
        }

    def _rewrites(
        self,
        tables: set[TableKey],
        added_df: DataFrame | None,
        schemas: dict[TableKey, StructType],
        deleted_df: DataFrame | None,
        truncate_projects: Collection[str],
    ) -> Iterator[RewritePlan]:
        """Yield rewrite plans for `tables`, grouped by current schema. `added_df` holds the new rows for all of them."""
        retained_schemas = {
            table: schemas[table]
            for table in tables
            if table in schemas and table[0] not in truncate_projects
        }
        # A new or truncated table takes the schema of its incoming rows, or keeps its current schema if there are none.
        reset_schemas = {
            table: schemas[table] if added_df is None else _EMPTY_SCHEMA
            for table in tables - retained_schemas.keys()
        }
        for group, schema in [
            *_group_by_schema(retained_schemas),
            *_group_by_schema(reset_schemas),
        ]:
            retained_df = None
            keys_df = None
            inserts_df = added_df
            if group <= retained_schemas.keys():
                # Each plan may broadcast its delete keys, so restrict them to the plan's own tables.
                keys_df = _select_deleted_keys(
                    deleted_df.filter(
                        f"_table IN ({', '.join(repr(tag_of(table)) for table in group)})"
                    )
                )
                stored_df = self._scan(group, schema)
                retained_df = stored_df.join(
                    keys_df, _build_key_join_condition(stored_df, keys_df), "left_anti"
                )
            if added_df is not None and group != tables:
                inserts_df = added_df.filter(
                    self.tag(f"{ROUTE}.").isin(list(map(tag_of, group)))
                )
            yield RewritePlan(
                group,
                (
                    schema
                    if inserts_df is None
                    else merge_types(schema, inserts_df.schema, roomy)
                ),
                retained_df,
                inserts_df,
                keys_df,
            )


def _union_scans(scans: list[DataFrame]) -> DataFrame:
    """Union `scans`. If there are many, coalesce to the larger of the shuffle partition count and default parallelism.

    Otherwise Spark partitions each scan separately, and every task returns metrics for all scans in the union.
    """
    df = union_by_name(scans)
    spark = scans[0].sparkSession
    if len(scans) <= _SCAN_COALESCE_THRESHOLD:
        return df
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def _stage_by_table(df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Materialize `df` partitioned by `_table`, rebalancing so a small table gets one file rather than one per task."""
    with disable_partition_coalescing(df.sparkSession):
        return scratch.hold(df.hint("rebalance", "_table"), partition_by=["_table"])


def _select_deleted_keys(issues_df: DataFrame) -> DataFrame:
    return issues_df.selectExpr(*(f"{name} AS deleted_{name}" for name in ISSUE_KEY))


def _build_key_join_condition(df: DataFrame, keys_df: DataFrame) -> list[Column]:
    return [df[ROUTE][name] == keys_df[f"deleted_{name}"] for name in ISSUE_KEY]


def _group_by_schema(
    schemas: dict[TableKey, StructType],
) -> list[tuple[set[TableKey], StructType]]:
    groups = defaultdict(set)
    for table, schema in schemas.items():
        groups[id(schema)].add(table)
    return [(tables, schemas[min(tables)]) for tables in groups.values()]
