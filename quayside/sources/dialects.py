"""Database dialects: JDBC driver classes and catalog queries for tables, sizes and primary keys."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    """JDBC driver and SQL templates for a database. `{schema}` and `{table}` are substituted as SQL literals.

    `tables_sql` returns (name, type), `sizes_sql` returns (name, bytes), and `key_sql` returns the name
    of the first primary key column. `bucket_sql` is an expression that hashes `{column}` into one of
    `{buckets}` buckets, numbered from 0.
    """

    name: str
    jdbc_class: str
    tables_sql: str
    sizes_sql: str | None = None
    key_sql: str | None = None
    bucket_sql: str | None = None


POSTGRESQL = Dialect(
    name="postgresql",
    jdbc_class="org.postgresql.Driver",
    tables_sql="SELECT table_name, table_type FROM information_schema.tables WHERE table_schema = {schema}",
    sizes_sql="""
        SELECT c.relname, pg_total_relation_size(c.oid) AS size_bytes
        FROM pg_catalog.pg_class c JOIN pg_catalog.pg_namespace n ON n.oid = c.relnamespace
        WHERE n.nspname = {schema} AND c.relkind = 'r'
    """,
    key_sql="""
        SELECT a.attname
        FROM pg_catalog.pg_constraint k
        JOIN pg_catalog.pg_class c ON c.oid = k.conrelid
        JOIN pg_catalog.pg_namespace n ON n.oid = c.relnamespace
        JOIN pg_catalog.pg_attribute a ON a.attrelid = c.oid AND a.attnum = k.conkey[1]
        WHERE k.contype = 'p' AND n.nspname = {schema} AND c.relname = {table}
    """,
    bucket_sql="mod(hashtext(CAST({column} AS text)) & 2147483647, {buckets})",
)

ORACLE = Dialect(
    name="oracle",
    jdbc_class="oracle.jdbc.OracleDriver",
    tables_sql="SELECT table_name, 'BASE TABLE' AS table_type FROM all_tables WHERE owner = {schema}",
    sizes_sql="SELECT table_name, num_rows * avg_row_len AS size_bytes FROM all_tables WHERE owner = {schema}",
    key_sql="""
        SELECT c.column_name
        FROM all_constraints k
        JOIN all_cons_columns c ON c.owner = k.owner AND c.constraint_name = k.constraint_name
        WHERE k.constraint_type = 'P' AND c.position = 1 AND k.owner = {schema} AND k.table_name = {table}
    """,
    bucket_sql="ORA_HASH({column}, {buckets} - 1)",
)

# The embedded database that ships with Spark.
DERBY = Dialect(
    name="derby",
    jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
    tables_sql="""
        SELECT t.tablename, CAST(CASE WHEN t.tabletype = 'V' THEN 'VIEW' ELSE 'BASE TABLE' END AS VARCHAR(10)) kind
        FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid
        WHERE s.schemaname = {schema}
    """,
    sizes_sql="""
        SELECT t.tablename, SUM(p.numallocatedpages * p.pagesize) size_bytes
        FROM sys.systables t, sys.sysschemas s, TABLE(syscs_diag.space_table()) p
        WHERE s.schemaid = t.schemaid AND p.tableid = t.tableid AND s.schemaname = {schema}
        GROUP BY t.tablename
    """,
    # Derby exposes index columns only through a text descriptor, such as "UNIQUE BTREE (2, 1)".
    key_sql="""
        SELECT c.columnname
        FROM sys.sysconstraints k
        JOIN sys.systables t ON t.tableid = k.tableid
        JOIN sys.sysschemas s ON s.schemaid = t.schemaid
        JOIN sys.syskeys y ON y.constraintid = k.constraintid
        JOIN sys.sysconglomerates i ON i.conglomerateid = y.conglomerateid
        JOIN sys.syscolumns c ON c.referenceid = t.tableid
        JOIN (VALUES ',', ')') ends (mark)
          ON LOCATE('(' || TRIM(CHAR(c.columnnumber)) || mark, CAST(i.descriptor AS VARCHAR(200))) > 0
        WHERE k.type = 'P' AND s.schemaname = {schema} AND t.tablename = {table}
    """,
)

DIALECTS = {dialect.name: dialect for dialect in (POSTGRESQL, ORACLE, DERBY)}


def get_dialect(url: str) -> Dialect | None:
    """The dialect of an address like `[jdbc:]postgresql://host/db`, or None if it names no known database."""
    return (
        DIALECTS.get(url.removeprefix("jdbc:").partition(":")[0])
        if ":" in url
        else None
    )
