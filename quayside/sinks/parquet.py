"""Tables stored as plain folders of Parquet files with a single schema, which any reader can open by path."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.schemas import (
    conform_to_schema,
    create_empty_df,
    merge_types,
    nullable,
    union_by_name,
)
from quayside.sinks.swap import FolderSwap, folder_name
from quayside.sinks.target import WriteValidator, Target
from quayside.storage import StoragePath, read_parquet


def find_parquet_file(folder: StoragePath) -> str | None:
    """Return the name of any Parquet file in `folder`, or None. Spark writes one even for an empty table."""
    return next(
        (name for name in folder.child_names() if name.endswith(".parquet")), None
    )


class ParquetTable(Target):
    """A single-writer Parquet table at `path`. An overwrite swaps the whole folder; see `sinks.swap`.

    Write methods accept `file_per`, the name of a column that splits the output but is not stored.
    Each task writes one file per distinct value of that column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.name = self.path = path.rstrip("/")
        parent, slash, self._folder = self.path.rpartition("/")
        self._swap = FolderSwap(spark, parent + slash or ".", self._folder)

    def exists(self) -> bool:
        return find_parquet_file(self._current()) is not None

    def modified(self) -> datetime | None:
        if not self.exists():
            return None
        marker = self._current() / "_SUCCESS"
        millis = (marker if marker.exists() else self._current()).modified_millis()
        return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=millis)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, [self._current().path])

    def overwrite(
        self,
        df: DataFrame,
        accept: WriteValidator | None = None,
        file_per: str | None = None,
    ) -> None:
        with self._swap.drafts() as staging_dir:
            staged_table_dir = staging_dir / self._folder
            self._write(df, staged_table_dir, file_per)
            if accept:
                accept(read_parquet(self.spark, [staged_table_dir.path]))

    def append(self, df: DataFrame, file_per: str | None = None) -> None:
        """Append `df`. Adding or widening a column rewrites the table, since readers infer the schema from one file."""
        if not self.exists():
            self.overwrite(df, file_per=file_per)
            return
        stored_df = self.read()
        conformed_df = conform_to_schema(df, merge_types(stored_df.schema, df.schema))
        if [
            field for field in nullable(conformed_df.schema) if field.name != file_per
        ] == nullable(stored_df.schema).fields:
            self._write(conformed_df, self._current(), file_per)
        else:
            self.overwrite(union_by_name([stored_df, conformed_df]), file_per=file_per)

    def superseded_paths(self) -> list[str]:
        """Return the folders holding previous versions, which a retention job may delete."""
        return self._swap.replaced()

    def _current(self) -> StoragePath:
        return self._swap.current(self._folder)

    def _write(self, df: DataFrame, folder: StoragePath, file_per: str | None) -> None:
        if file_per is None:
            df.write.parquet(folder.path, mode="append")
            return
        # Spark only splits files by value through partition folders, so write partitioned output and flatten it.
        with self._swap.scratch() as temp_dir:
            df.write.parquet(temp_dir.path, mode="append", partitionBy=file_per)
            folder.make_folder()
            for partition in (name for name in temp_dir.child_names() if "=" in name):
                for file in (temp_dir / partition).child_names():
                    (temp_dir / f"{partition}/{file}").move_to(
                        folder / f"piece-{partition.partition('=')[2]}-{file}"
                    )
        if not find_parquet_file(folder):
            create_empty_df(self.spark, df.drop(file_per).schema).write.parquet(
                folder.path, mode="append"
            )
        (folder / "_SUCCESS").touch()


class ParquetDataset:
    """A folder with one `ParquetTable` per name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create(self) -> None:
        StoragePath(self.spark, self.path).make_folder()

    def table(self, name: str) -> ParquetTable:
        if not name:
            raise ValueError("A table needs a name")
        return ParquetTable(self.spark, f"{self.path}/{folder_name(name)}")
