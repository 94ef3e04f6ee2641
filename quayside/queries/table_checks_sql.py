"""DuckDB reference SQL for the queries in `table_checks`."""

_PERMIT_BYTES = """[
    8, 8 * (office_id IS NOT NULL)::INT, strlen(holder), strlen(stage), 4 * (filed_on IS NOT NULL)::INT,
    8 * (changed_at IS NOT NULL)::INT, 16 * (fee IS NOT NULL)::INT, 16 * (plot_area IS NOT NULL)::INT,
    (urgent IS NOT NULL)::INT, strlen(remark), octet_length(seal), 16 * list_count(instalments),
    list_sum([strlen(text) FOR text IN map_keys(attrs) || map_values(attrs)]), strlen({last})
]"""

# For each table, a SQL list expression with the byte sizes of a row's values.
_VALUE_BYTES = {
    "permits": _PERMIT_BYTES.format(last="channel"),
    "permits_prior": _PERMIT_BYTES.format(last="desk_code"),
    "fee_entries": """[
        8 * list_count([entry_id, permit_id, office_id]), 8 * (booked_at IS NOT NULL)::INT,
        16 * list_count([receipt_no::DOUBLE, amount::DOUBLE, tax_rate::DOUBLE]),
        strlen(paid_by), strlen(memo), octet_length(voucher)
    ]""",
    "offices": "[8, strlen(office_name), 16 * (budget IS NOT NULL)::INT, 4 * (opened_on IS NOT NULL)::INT]",
    "issue_feed": "[16, strlen(project_key), strlen(payload)]",
}

_COMPARED_COLUMNS = "attrs changed_at fee filed_on holder instalments office_id plot_area remark seal stage urgent".split()

_FOREIGN_KEYS = [
    ("fee_entries", "entry_id", "permit_id", "permits"),
    ("fee_entries", "entry_id", "office_id", "offices"),
    ("permits", "permit_id", "office_id", "offices"),
]

ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in ("permits", "fee_entries", "offices", "source_tables", "issue_feed")
)

TABLE_SIZE_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, coalesce(sum(list_sum({sizes})), 0)::BIGINT AS size_bytes,
               nullif((size_bytes + 9437183) // 9437184, 0) AS n_pieces FROM {table}"""
    for table, sizes in _VALUE_BYTES.items()
)

FLOAT_KEY_COLLISIONS_SQL = """
SELECT min(receipt_no) AS low_receipt, max(receipt_no) AS high_receipt,
       count(DISTINCT receipt_no) AS n_receipts, count(*) AS n_entries
FROM fee_entries GROUP BY receipt_no::VARCHAR::FLOAT HAVING n_receipts > 1
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

SNAPSHOT_DIFF_SQL = f"""
WITH o AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM permits_prior),
n AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM permits)
SELECT permit_id,
       CASE WHEN o.permit_id IS NULL THEN 'inserted' WHEN n.permit_id IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_kind,
       CASE WHEN change_kind = 'updated' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM o FULL JOIN n USING (permit_id) WHERE changed_columns IS DISTINCT FROM ''
"""

REPLICA_ORPHAN_CHECK_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS missing_id,
               count(*) AS n_rows, min({primary_key}) AS first_id
        FROM {table} ANTI JOIN {parent} USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}"""
    for table, primary_key, name, parent in _FOREIGN_KEYS
)
