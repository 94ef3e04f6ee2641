"""Storage backends for the issue type tables: plain Parquet folders and a Spark catalog."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.operators.records import ISSUE_KEY
from quayside.operators.schemas import (
    conform_to_schema,
    create_empty_df,
    nullable,
    union_by_name,
)
from quayside.operators.shaping import ROUTE
from quayside.session import disable_partition_coalescing, run_concurrently
from quayside.sinks.catalog import CatalogDataset, CatalogTable
from quayside.sinks.parquet import ParquetTable, find_parquet_file
from quayside.sinks.swap import FolderSwap, folder_name
from quayside.sinks.type_tables import RewritePlan, TableKey, TypeTables, tag_of
from quayside.storage import StoragePath, read_parquet

_CATALOG_NAME_PATTERN = re.compile("((?:[a-z0-9]|_[0-9a-f]{2})*)__(.+)")


def _get_table_folder(table: TableKey) -> str:
    return "+".join(map(folder_name, table))


class IssueTables(TypeTables):
    """Stores each table as a plain Parquet folder at `<path>/issues/<project>+<table>`.

    Tables that share a schema are written in one job, and all tables changed by a sync are replaced in
    one swap. An issue that changes type therefore moves between tables in a single commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.name = self.path = path.rstrip("/")
        self.quarantine = ParquetTable(spark, f"{self.path}/quarantine")
        self.ledger = ParquetTable(spark, f"{self.path}/ledger")
        self._swap = FolderSwap(spark, f"{self.path}/issues", "tables")
        self._folders: dict[TableKey, StoragePath] = {}

    def path_of(self, project_key: str, table_name: str) -> str:
        return f"{self.path}/issues/{_get_table_folder((project_key, table_name))}"

    def superseded_paths(self) -> list[str]:
        """Return the folders holding previous versions, which a retention job may delete."""
        return self._swap.replaced()

    def _schemas(
        self, table_filter: Callable[[str, str], bool]
    ) -> dict[TableKey, StructType]:
        entries = self._swap.all_current().items()
        self._folders = {
            tuple(map(unquote, name.split("+", 1))): folder
            for name, folder in entries
            if "+" in name
        }
        schemas_by_table = {}
        schemas_by_write = {}
        unique_schemas = {}
        for table, folder in self._folders.items():
            if table_filter(*table) and (file := find_parquet_file(folder)):
                # The file name after the task number identifies the write, and all files in a write share a schema.
                write_id = file.split("-", 2)[-1]
                if write_id not in schemas_by_write:
                    schema = nullable(
                        read_parquet(self.spark, [(folder / file).path]).schema
                    )
                    schemas_by_write[write_id] = unique_schemas.setdefault(
                        schema.json(), schema
                    )
                schemas_by_table[table] = schemas_by_write[write_id]
        return schemas_by_table

    def _scan(self, tables: set[TableKey], schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, (self._folders[table].path for table in sorted(tables)), schema
        )

    def _publish(self, plans: list[RewritePlan]) -> None:
        plans_by_schema = defaultdict(list)
        for plan in plans:
            plans_by_schema[nullable(plan.schema).json()].append(plan)
        if plans_by_schema:
            with self._swap.drafts() as staging_dir, disable_partition_coalescing(
                self.spark
            ):
                run_concurrently(
                    self.spark,
                    lambda group: self._write(group, staging_dir),
                    plans_by_schema.values(),
                )

    def _write(self, plans: list[RewritePlan], staging_dir: StoragePath) -> None:
        """Write tables that share a schema in one job, then move each to its own folder in `staging_dir`."""
        df = union_by_name(plan.rows(self.spark) for plan in plans)
        partition_col = f"{ROUTE} table"
        with self._swap.scratch() as temp_dir:
            # Rebalancing gives a small table one file and spreads a large one over many tasks.
            tagged_df = df.withColumn(partition_col, self.tag(f"{ROUTE}.")).hint(
                "rebalance", col(partition_col)
            )
            tagged_df.write.parquet(
                temp_dir.path, mode="append", partitionBy=partition_col
            )
            partition_dirs = {
                name.partition("=")[2]: name for name in temp_dir.child_names()
            }
            for table in (table for plan in plans for table in plan.tables):
                if tag_of(table) in partition_dirs:
                    (temp_dir / partition_dirs[tag_of(table)]).move_to(
                        staging_dir / _get_table_folder(table)
                    )
                else:
                    create_empty_df(self.spark, df.schema).write.parquet(
                        (staging_dir / _get_table_folder(table)).path
                    )


class CatalogIssueTables(TypeTables):
    """Stores each table, with its own schema, as the catalog table `<project>__<table>` in `dataset`.

    Names are lowercased. Project key bytes other than uppercase letters and digits are escaped as `_`
    plus two hex digits. All new data is staged before the first table is replaced.

    Transactional formats instead update tables in place with MERGE INTO, one at a time. After a partial
    failure, run a repair: a cursor may have advanced past the changes for the remaining tables.
    """

    written_apart = ignores_case = True

    def __init__(self, dataset: CatalogDataset):
        self.spark = dataset.spark
        self.name = dataset.name
        self.dataset = dataset
        self.quarantine = dataset.table("quarantine")
        self.ledger = dataset.table("ledger")
        dataset.create()

    def catalog_table(self, project_key: str, table_name: str) -> CatalogTable:
        escaped_key = re.sub(
            rb"[^A-Z0-9]", lambda match: b"_%02x" % match[0][0], project_key.encode()
        ).decode()
        return self.dataset.table(f"{escaped_key}__{table_name}".lower())

    def recover(self) -> None:
        self.dataset.finish_replacing()

    def _schemas(
        self, table_filter: Callable[[str, str], bool]
    ) -> dict[TableKey, StructType]:
        matches = filter(
            None, map(_CATALOG_NAME_PATTERN.fullmatch, self.dataset.table_names())
        )
        all_tables = (
            (unquote(match[1].upper().replace("_", "%")), match[2]) for match in matches
        )
        tables = [table for table in all_tables if table_filter(*table)]
        schemas = run_concurrently(
            self.spark,
            lambda key: self.catalog_table(*key).read().schema,
            tables,
            at_once=8,
        )
        return dict(zip(tables, schemas))

    def _scan(self, tables: set[TableKey], schema: StructType) -> DataFrame:
        return union_by_name(self.catalog_table(*table).read() for table in tables)

    def _publish(self, plans: list[RewritePlan]) -> None:
        table_plans = [
            (self.catalog_table(*table), plan)
            for plan in plans
            for table in plan.tables
        ]
        if table_plans and not self.dataset.transactional:
            self.dataset.replace_tables(
                {table.table_name: plan.rows(self.spark) for table, plan in table_plans}
            )
            return
        merge_keys = [f"{ROUTE}.{name}" for name in ISSUE_KEY]
        for table, plan in table_plans:
            added_df = (
                None
                if plan.added is None
                else conform_to_schema(plan.added, plan.schema)
            )
            if plan.stay is None or not table.merge_in_place(
                plan.deleted, merge_keys, added_df
            ):
                table.overwrite(plan.rows(self.spark))
