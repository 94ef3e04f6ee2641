"""DuckDB SQL equivalents of the queries in `catalogs`."""

from quayside.queries.shared_sql import sanitize_name_sql

_LISTED_TABLES = (
    "(FROM source_tables WHERE dialect <> 'oracle' OR table_type = 'BASE TABLE')"
)
_NAME_COLUMNS = "table_id, source_name, table_schema, table_name"
_DENY_LIST_FILTER = (
    "table_name NOT IN ('audit_trail', 'job_locks', 'AUDIT_TRAIL', 'JOB_LOCKS')"
)
_ALLOW_LIST_FILTER = (
    "table_name IN ('audit_trail', 'dossiers', 'DOSSIERS', 'no_such_table')"
)

_NAME_SETS_CTE = """name_sets AS (
    SELECT table_id,
           list(DISTINCT lower(column_name)) FILTER (side = 'source') AS source_names,
           list(DISTINCT lower(column_name)) FILTER (side = 'target') AS target_names,
           count(*) FILTER (side = 'source') AS n_columns,
           count(*) FILTER (side = 'source' AND data_type LIKE 'decimal%') AS n_casts
    FROM catalog_columns GROUP BY table_id
)"""

CATALOG_DISCOVERY_SQL = f"""
SELECT {_NAME_COLUMNS},
       '"' || replace(table_schema, '"', '""') || '"."' || replace(table_name, '"', '""') || '"' AS quoted_name,
       {_DENY_LIST_FILTER} AS with_deny, {_ALLOW_LIST_FILTER} AS with_both
FROM {_LISTED_TABLES}
"""

EXCLUDE_TABLES_SQL = (
    f"SELECT {_NAME_COLUMNS} FROM {_LISTED_TABLES} WHERE {_DENY_LIST_FILTER}"
)

ONLY_TABLES_SQL = (
    f"SELECT {_NAME_COLUMNS} FROM {_LISTED_TABLES} WHERE {_ALLOW_LIST_FILTER}"
)

SANITIZE_NAMES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY table_id, lower(clean_name)) > 1 AS collides
FROM (SELECT table_id, ordinal, {sanitize_name_sql("column_name")} AS clean_name FROM catalog_columns WHERE side = 'source')
"""

SCHEMA_DELTA_SQL = f"""
WITH {_NAME_SETS_CTE}
SELECT table_id,
       list_sort([name FOR name IN source_names IF NOT list_contains(target_names, name)]) AS added,
       list_sort([name FOR name IN target_names IF NOT list_contains(source_names, name)]) AS removed,
       list_sort(source_names) <> list_sort(target_names) AS drifted
FROM name_sets WHERE source_names IS NOT NULL AND target_names IS NOT NULL
"""

COLUMN_TYPE_DRIFT_SQL = """
WITH firsts AS (
    SELECT * REPLACE (lower(column_name) AS column_name) FROM catalog_columns
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY table_id, side, lower(column_name))
)
SELECT table_id, column_name, if(s.data_type LIKE 'decimal%', 'float', s.data_type) AS expected_type,
       t.data_type AS target_type, expected_type <> target_type AS type_changed,
       s.is_nullable AND NOT t.is_nullable AS needs_relaxing
FROM firsts s JOIN firsts t USING (table_id, column_name)
WHERE s.side = 'source' AND t.side = 'target' AND (type_changed OR needs_relaxing)
"""

REPLICATION_PLAN_SQL = f"""
WITH {_NAME_SETS_CTE}
SELECT table_id, source_name, table_name,
       CASE WHEN source_names IS NULL THEN 'unreadable' WHEN target_names IS NULL THEN 'create'
            WHEN list_sort(source_names) <> list_sort(target_names) THEN 'recreate' ELSE 'overwrite' END AS action,
       coalesce(n_columns, 0) AS n_columns, coalesce(n_casts, 0) AS n_casts,
       CASE WHEN size_bytes > 0 THEN ((size_bytes::HUGEINT + 9437183) // 9437184)::BIGINT END AS n_pieces
FROM {_LISTED_TABLES} LEFT JOIN name_sets USING (table_id)
WHERE table_name NOT IN ('audit_trail', 'AUDIT_TRAIL')
"""

TABLE_LOAD_ORDER_SQL = """
WITH RECURSIVE needs AS (
    SELECT DISTINCT table_id, ref_table_id FROM catalog_columns
    WHERE side = 'source' AND ref_table_id <> table_id
      AND table_id IN (SELECT table_id FROM source_tables) AND ref_table_id IN (SELECT table_id FROM source_tables)
),
reaches AS (
    FROM needs
    UNION SELECT r.table_id, n.ref_table_id FROM reaches r JOIN needs n ON n.table_id = r.ref_table_id
),
stuck AS (
    SELECT table_id FROM reaches WHERE ref_table_id IN (SELECT table_id FROM reaches WHERE table_id = ref_table_id)
),
chains AS (
    SELECT table_id, 0 AS length FROM source_tables ANTI JOIN stuck USING (table_id)
    UNION SELECT n.table_id, length + 1 FROM chains c JOIN needs n ON n.ref_table_id = c.table_id
          WHERE n.table_id NOT IN (FROM stuck)
)
SELECT table_id, max(length) AS wave, max(length) IS NULL AS blocked
FROM source_tables LEFT JOIN chains USING (table_id) GROUP BY table_id
"""
