"""Source interface for replication, and a factory that creates a source from a URL or path."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.dialects import get_dialect
from quayside.sources.folder import FolderSource
from quayside.sources.jdbc import JdbcSource


class RelationalSource(Protocol):
    def tables(self, schema: str) -> DataFrame:
        """List tables as (`dialect`, `table_schema`, `table_name`, `table_type`, `size_bytes`).

        A size of null or 0 means unknown.
        """

    def columns(self, schema: str, table: str) -> StructType:
        """Return a table's schema without reading its rows."""

    def read(self, schema: str, table: str) -> DataFrame:
        """Read all rows and columns of a table."""

    def read_ranges(
        self, schema: str, table: str, split_column: str, pieces: int
    ) -> DataFrame:
        """Read each row exactly once, in up to `pieces` ascending key ranges, with the range index in `piece`."""

    def query(self, text: str) -> DataFrame:
        """Run a SQL query against the source's tables."""


def open_source(
    spark: SparkSession, source: RelationalSource | str, **jdbc_kwargs
) -> RelationalSource:
    """A `JdbcSource` for an address like `[jdbc:]postgresql://host/db`, a `FolderSource` for any other text."""
    if not isinstance(source, str):
        return source
    if source.startswith("jdbc:") or get_dialect(source):
        return JdbcSource(spark, source, **jdbc_kwargs)
    return FolderSource(spark, source)
