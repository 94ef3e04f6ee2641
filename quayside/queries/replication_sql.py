"""DuckDB reference SQL for the queries in `replication`."""

_PERMIT_COLUMNS = "permit_id,office_id,holder,stage,filed_on,changed_at,fee,plot_area,urgent,remark,seal,instalments,attrs,channel"
_REGISTRY_COLUMNS = {
    "permits": _PERMIT_COLUMNS,
    "fee_entries": "entry_id,permit_id,office_id,receipt_no,amount,tax_rate,booked_at,paid_by,memo,voucher",
    "offices": "office_id,office_name,budget,opened_on",
}

_COLUMN_STATS = "\nUNION ALL ".join(
    f"""SELECT upper('{table}') AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
               typeof(any_value({name})) AS source_type, count(*) AS n_rows, count({name}) AS n_values FROM {table}"""
    for table, names in _REGISTRY_COLUMNS.items()
    for ordinal, name in enumerate(names.split(","), start=1)
)

_OWNER_TABLES = """
    SELECT table_name FROM source_tables
    WHERE source_name = 'treasury' AND table_schema = 'REGISTRY' AND table_type = 'BASE TABLE'
"""

REPLICATE_OWNER_TABLES_SQL = f"""
WITH listed AS ({_OWNER_TABLES} AND table_name <> 'AUDIT_TRAIL'), facts AS ({_COLUMN_STATS})
SELECT table_name, coalesce(column_name, '') AS column_name, if(ordinal IS NULL, 'failed', 'ok') AS status,
       ordinal, starts_with(source_type, 'DECIMAL') AND NOT ends_with(source_type, ']') AS is_float, n_rows, n_values
FROM listed LEFT JOIN facts USING (table_name)
"""

REPLICATE_WITHOUT_BINARY_SQL = f"""
WITH listed AS ({_OWNER_TABLES} AND table_name NOT IN ('ARCHIVE_FEES', 'AUDIT_TRAIL')),
copies AS (
    SELECT table_name, max(n_rows) AS n_rows, string_agg(column_name, ',' ORDER BY ordinal) AS column_names,
           count(*) FILTER (source_type LIKE 'DECIMAL%)')::INT AS n_floats
    FROM ({_COLUMN_STATS}) WHERE source_type <> 'BLOB' GROUP BY table_name
),
first_failure AS (SELECT min(table_name) FROM listed ANTI JOIN copies USING (table_name)),
outcomes AS (
    SELECT table_name, CASE WHEN table_name = (FROM first_failure) THEN 'failed'
                            WHEN table_name > (FROM first_failure) THEN 'skipped' ELSE 'ok' END AS status
    FROM listed
)
SELECT o.table_name, status, n_rows, column_names, n_floats
FROM outcomes o LEFT JOIN copies c ON c.table_name = o.table_name AND status = 'ok'
"""

# Cast decimals to FLOAT via VARCHAR, because DuckDB's direct cast does not always round to the nearest float.
COPY_TABLE_SQL = """
SELECT permit_id, office_id, holder, stage, filed_on, changed_at,
       fee::VARCHAR::FLOAT AS fee, plot_area::VARCHAR::FLOAT AS plot_area, urgent, remark,
       hex(seal) AS seal_hex, instalments,
       array_to_string([concat_ws('=', e.key, e.value) FOR e IN list_sort(map_entries(attrs))], ';') AS attrs_text,
       channel
FROM permits
"""

WAREHOUSE_CONNECTOR_LOAD_SQL = """
WITH registry AS (
    SELECT 'permits' AS table_name, 'seal' AS binary_column, count(*) AS n_rows FROM permits
    UNION ALL SELECT 'fee_entries', 'voucher', count(*) FROM fee_entries
    UNION ALL SELECT 'offices', '', count(*) FROM offices
)
SELECT 'bucket' AS way, table_name, 'created' AS action, '' AS added, n_rows FROM registry
UNION ALL
SELECT 'direct', table_name, 'appended', binary_column, 2 * n_rows FROM registry
"""

WRITE_OVERWRITE_SQL = """
SELECT stage, count(*) AS n_rows, sum(fee)::DECIMAL(22, 2) AS total_fee FROM permits GROUP BY stage
"""

WRITE_EVOLVE_SCHEMA_SQL = """
SELECT permit_id, holder, stage, changed_at, fee::VARCHAR::FLOAT AS fee, desk_code, channel
FROM (FROM permits_prior UNION ALL BY NAME FROM permits)
"""

UNION_TABLES_SQL = """
SELECT permit_id, changed_at, desk_code, channel FROM (FROM permits_prior UNION ALL BY NAME FROM permits)
"""

TABLE_INCREMENTAL_UPSERT_SQL = """
WITH mark AS (SELECT date_trunc('minute', max(changed_at)) AS since FROM permits_prior),
changed AS (FROM permits WHERE (FROM mark) IS NULL OR changed_at > (FROM mark)),
stayed AS (FROM permits_prior ANTI JOIN changed USING (permit_id) WHERE (FROM mark) IS NOT NULL)
SELECT permit_id, holder, stage, changed_at, fee, desk_code, channel FROM (FROM stayed UNION ALL BY NAME FROM changed)
"""

TABLE_DELETION_SWEEP_SQL = """
SELECT permit_id, holder, stage, changed_at, fee, desk_code FROM permits_prior SEMI JOIN permits USING (permit_id)
"""

REPLICATION_RUN_LOG_SQL = """
WITH contents(table_name, n_rows) AS (
    SELECT 'permits', count(*) FROM permits
    UNION ALL SELECT 'fee_entries', count(*) FROM fee_entries
    UNION ALL SELECT 'offices', count(*) FROM offices
)
SELECT count(*) AS n_attempts, count(*) - count(n_rows) AS n_failed, coalesce(sum(n_rows), 0)::BIGINT AS rows_copied,
       coalesce(string_agg(table_name, ', ' ORDER BY table_name) FILTER (n_rows IS NULL), '') AS failed_tables,
       if(n_failed = 0, 'ok', 'failed') AS status
FROM source_tables LEFT JOIN contents USING (table_name)
WHERE source_name = 'civic' AND table_schema = 'registry' AND table_name <> 'audit_trail'
HAVING count(*) > 0
"""

SOURCE_QUERY_SCAN_SQL = """
SELECT office_id, date_trunc('month', booked_at)::DATE AS month_start, office_name,
       count(*) AS n_entries, sum(amount)::DECIMAL(24, 2) AS total_amount
FROM fee_entries JOIN offices USING (office_id) WHERE booked_at IS NOT NULL GROUP BY ALL
"""

LEDGER_FLOATS = """
    receipt_no::VARCHAR::FLOAT AS receipt_no, amount::VARCHAR::FLOAT AS amount, tax_rate::VARCHAR::FLOAT AS tax_rate
"""

DECIMAL_TO_FLOAT_SQL = f"SELECT entry_id, {LEDGER_FLOATS} FROM fee_entries"

DROP_COLUMNS_BY_TYPE_SQL = "SELECT * EXCLUDE (seal, instalments, attrs) FROM permits"
