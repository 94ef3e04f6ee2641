"""Read and write tables in a Spark catalog, either the session catalog or one provided by a warehouse connector."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime, timedelta
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from quayside.functions.names import spark_identifier
from quayside.operators.schemas import (
    conform_to_schema,
    fields_by_name,
    merge_types,
    nullable,
    union_by_name,
)
from quayside.session import collect_metadata, run_concurrently
from quayside.sinks.target import WriteValidator, Target, ModifiedTimeLookup
from quayside.storage import StoragePath, TemporaryFolder

# Table formats that support atomic overwrites and MERGE INTO.
TRANSACTIONAL_FORMATS = ("delta", "hudi", "iceberg")

# Name prefixes for staging tables, the last staging table of a complete batch (the commit marker), and archived tables.
_DRAFT = "tmp_next_"
_LAST_DRAFT = "tmp_last_"
_REPLACED = "tmp_replaced_"


def build_merge_statement(
    target: str, source: str, keys: Sequence[str], columns: Sequence[str]
) -> str:
    """Build a MERGE that deletes rows whose `keys` match `key_0`... in `source` and inserts its `added` structs."""
    merge_condition = " AND ".join(
        f"held.{key} = change.key_{index}" for index, key in enumerate(keys)
    )
    names = list(map(spark_identifier, columns))
    return f"""
        MERGE INTO {target} AS held USING {source} AS change ON {merge_condition}
        WHEN MATCHED THEN DELETE
        WHEN NOT MATCHED AND change.added IS NOT NULL
        THEN INSERT ({", ".join(names)}) VALUES ({", ".join(f"change.added.{name}" for name in names)})
    """


class CatalogDataset:
    """The namespace `[catalog.]dataset`, whose tables are written in `table_format` with `options`.

    `modified_at` looks up the last modified time of `<namespace>.<table>`. If omitted, the time is
    taken from the table's data files, if it has any.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        location: str | None = None,
        modified_at: ModifiedTimeLookup | None = None,
    ):
        self.spark = spark
        self.name = namespace
        self.namespace = ".".join(map(spark_identifier, namespace.split(".")))
        self.table_format = table_format
        self.transactional = table_format.lower() in TRANSACTIONAL_FORMATS
        self.options = dict(options or {})
        self.location = location
        self.modified_at = modified_at

    def create(self) -> None:
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
        if self.location:
            self.spark.sql(
                f"{statement} LOCATION :location", args={"location": self.location}
            )
        else:
            self.spark.sql(statement)

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self, name)

    def table_names(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.namespace}").filter(
            "NOT isTemporary"
        )
        return sorted(
            row.tableName
            for row in collect_metadata(tables_df, f"tables in {self.name}")
        )

    def replace_tables(
        self,
        dfs_by_table: Mapping[str, DataFrame],
        accept: WriteValidator | None = None,
    ) -> None:
        """Write each DataFrame to a staging table, then rename the tables into place once all writes succeed."""
        with ExitStack() as rollback:

            def stage_table(name: str) -> TemporaryFolder | None:
                table = self.table(_DRAFT + name)
                self._retire(table)
                folder = self._folder and TemporaryFolder(
                    self.spark, self._folder, "table"
                )
                if folder:
                    rollback.callback(folder.remove)
                rollback.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table.name}")
                table.save(
                    dfs_by_table[name],
                    "errorifexists",
                    **({"path": folder.path} if folder else {}),
                )
                if accept:
                    accept(table.read())
                return folder

            folders = run_concurrently(self.spark, stage_table, dfs_by_table, at_once=8)
            *other_names, last_name = dfs_by_table
            self._rename(_DRAFT + last_name, _LAST_DRAFT + last_name)
            rollback.pop_all()
        for folder in filter(None, folders):
            folder.keep()
        self._move_in(other_names, last_name)

    def finish_replacing(self) -> None:
        """Complete a `replace_tables` call interrupted during its renames. No other replacement may be running."""
        names = self.table_names()
        staged, markers = (
            [name.removeprefix(p) for name in names if name.startswith(p)]
            for p in (_DRAFT, _LAST_DRAFT)
        )
        if markers:
            self._move_in(staged, *markers)
        else:
            for name in staged:
                self._retire(self.table(_DRAFT + name))

    def finish_replacing_one(self, name: str) -> None:
        """Complete an interrupted single-table replacement. Safe to call while other tables are being replaced."""
        if self.table(_LAST_DRAFT + name).exists():
            self._move_in([], name)

    @cached_property
    def _folder(self) -> str | None:
        return self.spark.catalog.getDatabase(self.name).locationUri

    def _move_in(self, other_names: Sequence[str], last_name: str) -> None:
        for prefix, name in [
            *((_DRAFT, name) for name in other_names),
            (_LAST_DRAFT, last_name),
        ]:
            self._retire(self.table(name))
            self._rename(prefix + name, name)

    def _retire(self, table: CatalogTable) -> None:
        """Free a table's name without deleting its data. Cleanup is left to an external retention job."""
        if not table.exists():
            return
        if self.spark.catalog.getTable(table.name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {table.name}")
        else:
            self._rename(
                table.table_name,
                f"{_REPLACED}{uuid.uuid4().hex[:8]}_{table.table_name}",
            )

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.table(name).name} RENAME TO {self.table(new_name).name}"
        )


class CatalogTable(Target):
    def __init__(self, dataset: CatalogDataset, name: str):
        self.spark = dataset.spark
        self.dataset = dataset
        self.table_name = name
        self.name = f"{dataset.namespace}.{spark_identifier(name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def modified(self) -> datetime | None:
        if self.dataset.modified_at:
            return self.dataset.modified_at(f"{self.dataset.name}.{self.table_name}")
        if not self.exists() or not (files := self.read().inputFiles()):
            return None
        # Checking one file is enough because an overwrite replaces them all.
        millis = StoragePath(self.spark, unquote(files[0])).modified_millis()
        return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=millis)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame, accept: WriteValidator | None = None) -> None:
        if self.dataset.transactional:
            self.save(df, "overwrite", overwriteSchema="true")
        else:
            self.dataset.finish_replacing_one(self.table_name)
            self.dataset.replace_tables({self.table_name: df}, accept)

    def append(self, df: DataFrame) -> None:
        self.dataset.finish_replacing_one(self.table_name)
        if not self.exists():
            self.overwrite(df)
        elif (conformed_df := self._make_room(df)) is None:
            self.overwrite(union_by_name([self.read(), df]))
        else:
            self.save(conformed_df, "append")

    def merge(self, delete: DataFrame, insert: DataFrame | None = None) -> None:
        if not self.merge_in_place(
            delete, list(map(spark_identifier, delete.columns)), insert
        ):
            super().merge(delete, insert)

    def merge_in_place(
        self, delete: DataFrame, keys: Sequence[str], insert: DataFrame | None
    ) -> bool:
        """Run `merge` as a MERGE INTO. Return False if the format lacks support or a column type must change.

        `keys` are SQL expressions for the target fields that correspond to the columns of `delete`.
        """
        if not self.dataset.transactional:
            return False
        if (
            conformed_df := self._make_room(
                self.read().limit(0) if insert is None else insert
            )
        ) is None:
            return False
        deletes_df = delete.toDF(
            *(f"key_{index}" for index in range(len(keys)))
        ).distinct()
        view = f"changes_{uuid.uuid4().hex}"
        inserts_df = conformed_df.select(struct("*").alias("added"))
        deletes_df.unionByName(inserts_df, allowMissingColumns=True).createTempView(
            view
        )
        try:
            deletes_df.sparkSession.sql(
                build_merge_statement(self.name, view, keys, conformed_df.columns)
            )
        finally:
            deletes_df.sparkSession.catalog.dropTempView(view)
        return True

    def save(self, df: DataFrame, mode: str, **options: str) -> None:
        df.write.saveAsTable(
            self.name,
            format=self.dataset.table_format,
            mode=mode,
            **self.dataset.options | options,
        )

    def _make_room(self, df: DataFrame) -> DataFrame | None:
        """Add new columns to the table and return `df` conformed to it, or None if a column type must change."""
        current_schema = nullable(self.read().schema)
        merged_schema = merge_types(current_schema, df.schema)
        if any(old != new for old, new in zip(current_schema, merged_schema)):
            return None
        added = [
            field
            for name, field in fields_by_name(merged_schema).items()
            if name not in fields_by_name(current_schema)
        ]
        if added:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(added).toDDL()})"
            )
        return conform_to_schema(df, merged_schema)
