"""Read a directory of Parquet exports as database tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from quayside.functions.names import column, spark_identifier
from quayside.operators.keyed import deduplicate_by_key
from quayside.operators.ranges import compute_range_boundaries, range_number
from quayside.session import create_local_df
from quayside.storage import StoragePath

_SUFFIX = ".parquet"

# Maximum input bytes per streaming micro-batch.
BATCH_BYTES = 64 << 30

# Spark's minimum input split size for file scans.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(table_path(folder, name))


def stored_bytes(spark: SparkSession, folder: str, name: str) -> int:
    return StoragePath(spark, table_path(folder, name)).size_bytes()


def _is_small_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table is too small on disk to produce one input split per core."""
    return (
        stored_bytes(spark, folder, name)
        < spark.sparkContext.defaultParallelism * _SMALLEST_SPLIT_BYTES
    )


def repartition_if_small(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Repartition a small table across all cores, since even a few MB of compressed JSON take seconds to parse."""
    spark = df.sparkSession
    if not _is_small_table(spark, folder, name):
        return df
    # Hashing on file name and row index balances as well as round-robin, but avoids its implicit sort.
    return df.repartition(
        spark.sparkContext.defaultParallelism,
        "_metadata.file_name",
        "_metadata.row_index",
    )


def read_json_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of JSON payloads, partitioned for parallel parsing; see `repartition_if_small`."""
    return repartition_if_small(read_table(spark, folder, name), folder, name)


def read_deduplicated_json(
    spark: SparkSession, folder: str, name: str, key: str
) -> DataFrame:
    """Read a table with `read_json_table` and deduplicate it by `key`."""
    return deduplicate_by_key(read_json_table(spark, folder, name), key)


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream. Each micro-batch reads up to `batch_bytes`, but at least one file."""
    # The file stream source accepts a single file only as a glob, so wrap the name in braces.
    pattern = table_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


class FolderSource:
    """Relational source that exposes the Parquet exports in `folder` as a single schema.

    `exports` maps table names to export names; by default each export is a table of the same name.
    `catalog` is the catalog of the original database. If omitted, the table list is built from the
    exports and their sizes on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame | None = None,
        exports: Mapping[str, str] | None = None,
    ):
        if exports is None:
            files = StoragePath(spark, folder).child_names()
            exports = {
                name: name
                for name in (
                    file.removesuffix(_SUFFIX)
                    for file in files
                    if file.endswith(_SUFFIX)
                )
            }
        self.spark = spark
        self.folder = folder
        self.catalog = catalog
        self.exports = exports

    def tables(self, schema: str) -> DataFrame:
        sizes = {
            table: stored_bytes(self.spark, self.folder, name)
            for table, name in self.exports.items()
        }
        exports_df = create_local_df(
            self.spark, sizes.items(), "table_name string, stored_bytes bigint"
        )
        if self.catalog is None:
            catalog_columns = {
                "dialect": lit("folder"),
                "table_schema": lit(schema),
                "table_type": lit("BASE TABLE"),
            }
            return exports_df.withColumns(catalog_columns).withColumnRenamed(
                "stored_bytes", "size_bytes"
            )
        # Use the larger size so a stale catalog estimate does not under-partition a table that has grown.
        size_bytes = expr(
            "if(size_bytes > 0, greatest(size_bytes, stored_bytes), NULL)"
        )
        tables_df = self.catalog.filter(col("table_schema") == schema).join(
            exports_df, "table_name", "left"
        )
        return tables_df.withColumn("size_bytes", size_bytes).drop("stored_bytes")

    def columns(self, schema: str, table: str) -> StructType:
        return self.read(schema, table).schema

    def read(self, schema: str, table: str) -> DataFrame:
        if table not in self.exports:
            raise LookupError(f"{self.folder} holds no export of {schema}.{table}")
        return read_table(self.spark, self.folder, self.exports[table])

    def read_ranges(
        self, schema: str, table: str, split_column: str, pieces: int
    ) -> DataFrame:
        """Read a table with each row's range index in `piece`.

        File scans are already parallel, so all ranges come from one scan with no shuffle.
        """
        df = self.read(schema, table)
        return df.withColumn(
            "piece",
            range_number(
                column(split_column), compute_range_boundaries(df, split_column, pieces)
            ),
        )

    def query(self, text: str) -> DataFrame:
        """Run a Spark SQL query against the exports it references, without affecting the session's views."""
        referenced_tables = [
            table
            for table in self.exports
            if re.search(rf"(?<!\w){re.escape(table)}(?!\w)", text, re.I)
        ]
        table_dfs = {
            f"table_{index}": self.read("", name)
            for index, name in enumerate(referenced_tables)
        }
        ctes = ", ".join(
            f"{spark_identifier(name)} AS (TABLE {{{placeholder}}})"
            for name, placeholder in zip(referenced_tables, table_dfs)
        )
        if not table_dfs:
            return self.spark.sql(text)
        escaped_sql = text.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **table_dfs
        )
