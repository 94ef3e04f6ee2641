"""JDBC source that reads a relational database in parallel by key range."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, rtrim, spark_partition_id
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.names import sql_identifier
from quayside.operators.ranges import compute_range_boundaries
from quayside.scratch import materialize
from quayside.sources.dialects import Dialect, get_dialect

log = logging.getLogger(__name__)

# Rows fetched per round trip. Without a fetch size, some JDBC drivers buffer the entire table.
FETCH_SIZE = 10_000

_SPLITTABLE_TYPES = (NumericType, DateType, TimestampNTZType)
_LONG_MAX = 2**63 - 1

# Tables without a key are bucketed on up to this many columns, excluding LOB types, which cannot be hashed.
_MAX_BUCKET_COLUMNS = 3
_LOB_TYPES = ("CLOB", "NCLOB", "LONG", "XML", "XMLTYPE")


def sql_literal(value: Any) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, date):
        # Use JDBC escape syntax, which each driver translates to its native date or timestamp literal.
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return f"{value:f}" if isinstance(value, Decimal) else repr(value)


def range_predicates(split_column: str, boundaries: list[Any]) -> list[str]:
    """Build predicates that assign each row to exactly one range, ordered to match `ranges.range_number`."""
    if not boundaries:
        return ["1 = 1"]
    key = sql_identifier(split_column)
    literals = [sql_literal(boundary) for boundary in boundaries]
    inner_predicates = [
        f"{key} > {lower} AND {key} <= {upper}" for lower, upper in pairwise(literals)
    ]
    return [
        f"{key} <= {literals[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} > {literals[-1]}",
    ]


def _bucket_expression(
    field: StructField, dialect: Dialect, n_buckets: int
) -> str | None:
    """Return a SQL expression that maps the column to a small integer, or None if its type is unsupported."""
    name = sql_identifier(field.name)
    if field.metadata.get("jdbcClientType", "").upper() in _LOB_TYPES:
        return None
    if dialect.bucket_sql and isinstance(
        field.dataType, (*_SPLITTABLE_TYPES, StringType)
    ):
        return dialect.bucket_sql.format(column=name, buckets=n_buckets)
    if isinstance(field.dataType, IntegralType):
        # A prime modulus avoids skew when keys increment by a round step, such as 10 or 100.
        return f"ABS(MOD({name}, 1009))"
    return f"LENGTH({name})" if isinstance(field.dataType, StringType) else None


def bucket_predicates(
    fields: Iterable[StructField], dialect: Dialect, n_buckets: int
) -> list[str] | None:
    """Build predicates that assign each row to exactly one bucket, using the first supported `fields`.

    Returns None if no field is supported or fewer than two buckets are requested.
    """
    terms = list(
        filter(
            None, (_bucket_expression(field, dialect, n_buckets) for field in fields)
        )
    )[:_MAX_BUCKET_COLUMNS]
    sum_expr = " + ".join(f"COALESCE({term}, 0)" for term in terms)
    return (
        [
            f"MOD({sum_expr}, {n_buckets}) = {bucket_id}"
            for bucket_id in range(n_buckets)
        ]
        if terms and n_buckets > 1
        else None
    )


class JdbcSource:
    """Relational source for the database at `url`. Table names are always qualified and quoted.

    Tables are read over up to `connections` connections, partitioned on their column in `split_columns`
    or, by default, their primary key. Numeric and temporal keys use ranges; other keys use hash buckets.
    Views, tables without a key and queries are hash-bucketed on their first columns. Each partition is read
    in its own transaction, so choose an immutable split column. `options` are passed to Spark's JDBC reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 8,
        split_columns: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
        dialect: Dialect | None = None,
    ):
        self.dialect = dialect or get_dialect(url)
        if self.dialect is None:
            raise ValueError("The address names no known database; pass a Dialect")
        self.spark = spark
        self.url = "jdbc:" + url.removeprefix("jdbc:")
        self.connections = connections
        self.split_columns = dict(split_columns or {})
        self.options = {
            "driver": self.dialect.jdbc_class,
            "fetchsize": str(FETCH_SIZE),
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    def tables(self, schema: str) -> DataFrame:
        tables_df = self._ask(self.dialect.tables_sql, schema).toDF(
            "table_name", "table_type"
        )
        sizes_df = self._sizes(schema)
        if sizes_df is None:
            tables_df = tables_df.withColumn("size_bytes", lit(None))
        else:
            tables_df = tables_df.join(sizes_df, "table_name", "left")
        return tables_df.select(
            lit(self.dialect.name).alias("dialect"),
            lit(schema).alias("table_schema"),
            "table_name",
            rtrim("table_type").alias("table_type"),
            col("size_bytes").cast("bigint"),
        )

    def columns(self, schema: str, table: str) -> StructType:
        return self._scan(_qualified_name(schema, table)).schema

    def read(self, schema: str, table: str) -> DataFrame:
        columns = self.columns(schema, table)
        split_column = self.split_columns.get(table) or self._primary_key(schema, table)
        if split_column and isinstance(
            columns[split_column].dataType, _SPLITTABLE_TYPES
        ):
            return self._scan_ranges(schema, table, split_column, self.connections)
        bucket_fields = [columns[split_column]] if split_column else columns
        return self._scan(
            _qualified_name(schema, table),
            bucket_predicates(bucket_fields, self.dialect, self.connections),
        )

    def read_ranges(
        self, schema: str, table: str, split_column: str, pieces: int
    ) -> DataFrame:
        return self._scan_ranges(schema, table, split_column, pieces).withColumn(
            "piece", spark_partition_id()
        )

    def query(self, text: str, connections: int | None = None) -> DataFrame:
        """Push a query down to the database, which evaluates it once per connection.

        Pass `connections=1` if the query is expensive or non-deterministic.
        """
        subquery = f"({text}) queried"
        predicates = bucket_predicates(
            self._scan(subquery).schema, self.dialect, connections or self.connections
        )
        return self._scan(subquery, predicates)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.options)

    def _ask(self, template: str, schema: str, table: str = "") -> DataFrame:
        return self._scan(
            f"({template.format(schema=sql_literal(schema), table=sql_literal(table))}) asked"
        )

    def _sizes(self, schema: str) -> DataFrame | None:
        """Return table sizes, or None if unavailable. Sizes only tune writes, so missing permissions are not fatal."""
        if self.dialect.sizes_sql is None:
            return None
        try:
            return materialize(
                self._ask(self.dialect.sizes_sql, schema).toDF(
                    "table_name", "size_bytes"
                )
            )
        except (PySparkException, Py4JJavaError):
            log.warning(
                "The table sizes of %s cannot be read and count as unknown",
                schema,
                exc_info=True,
            )
            return None

    def _primary_key(self, schema: str, table: str) -> str | None:
        key_row = (
            self.dialect.key_sql
            and self._ask(self.dialect.key_sql, schema, table).first()
        )
        return key_row[0] if key_row else None

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self.options
        )

    def _scan_ranges(
        self, schema: str, table: str, split_column: str, pieces: int
    ) -> DataFrame:
        boundaries = self._cuts(_qualified_name(schema, table), split_column, pieces)
        return self._scan(
            _qualified_name(schema, table), range_predicates(split_column, boundaries)
        )

    def _cuts(self, table: str, split_column: str, pieces: int) -> list[Any]:
        """Compute boundaries for ranges of equal row count, scanning only the split column in equal-width ranges."""
        key = sql_identifier(split_column)
        # Query MIN and MAX separately so that each needs only one index lookup.
        bounds_sql = f"SELECT MIN({key}) AS end_key FROM {table} UNION ALL SELECT MAX({key}) AS end_key FROM {table}"
        bounds = {
            value for (value,) in self._scan(f"({bounds_sql}) both_ends").collect()
        }
        if len(bounds) < 2:
            return []
        lower, upper = sorted(bounds)
        if not isinstance(lower, date):
            lower, upper = (
                int(max(-_LONG_MAX, min(bound, _LONG_MAX))) for bound in (lower, upper)
            )
        reader = self._reader().options(
            dbtable=table,
            partitionColumn=split_column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=pieces,
        )
        return compute_range_boundaries(reader.load(), split_column, pieces)


def _qualified_name(schema: str, table: str) -> str:
    return f"{sql_identifier(schema)}.{sql_identifier(table)}"
