"""DuckDB reference SQL for the queries in `issue_records`."""

from quayside.queries.shared_sql import (
    BUSIEST_PROJECT,
    FETCHES_CTE,
    FIELD_MEMBERS_CTE,
    LATEST_VERSIONS_CTE,
    PAGES_CTE,
    VERSIONS_CTE,
    parse_utc_timestamp,
    json_kind,
    sanitize_name_sql,
    length_at,
    text_at,
)

PAGED_ISSUE_SCAN_SQL = f"""
WITH {PAGES_CTE}
SELECT scan_id, jira AS issue_key, count(*) OVER (PARTITION BY scan_id, jira) AS times_seen, start_at, position,
       {text_at("record", "$.id")} AS issue_id, updated_text,
       {length_at("record", "$.changelog.histories")} AS n_histories
FROM elements SEMI JOIN counting USING (page_id) WHERE jira IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scan_id, jira ORDER BY start_at DESC, position DESC) = 1
"""

_REPORTED_TOTAL = """
    max(CASE WHEN json_type(page, '$.total') LIKE '%BIGINT' THEN try_cast(page ->> 'total' AS BIGINT) END)
    FILTER (n_issues IS NOT NULL)
"""

PAGE_GAP_AUDIT_SQL = f"""
WITH {PAGES_CTE},
scans AS (
    SELECT scan_id, count(*) - count(n_issues) AS n_unreadable, count(*) FILTER (n_issues = 0) > 0 AS ended,
           {_REPORTED_TOTAL} AS announced
    FROM responses GROUP BY scan_id
),
received AS (
    SELECT scan_id, count(DISTINCT page_id) AS pages, count(*) AS records, count(DISTINCT jira) AS keys
    FROM elements SEMI JOIN counting USING (page_id) GROUP BY scan_id
)
SELECT scan_id, n_unreadable, coalesce(pages, 0) AS n_pages, coalesce(records, 0) AS n_received,
       coalesce(keys, 0) AS n_keys, announced, ended, ended AND n_keys IS NOT DISTINCT FROM announced AS complete
FROM scans LEFT JOIN received USING (scan_id)
"""

PAGE_REFETCH_PLAN_SQL = f"""
WITH {PAGES_CTE},
scans AS (
    SELECT scan_id, least(min(start_at) FILTER (n_issues = 0), {_REPORTED_TOTAL}) AS reach FROM responses GROUP BY scan_id
),
spans AS (
    SELECT scan_id, start_at::BIGINT AS low, low + n_issues AS high FROM counting
    UNION ALL SELECT scan_id, NULL, NULL FROM scans
),
gaps AS (
    SELECT scan_id, coalesce(max(high) OVER earlier, 0) AS start_at, least(low, reach) - start_at AS n_missing
    FROM spans JOIN scans USING (scan_id)
    WINDOW earlier AS (PARTITION BY scan_id ORDER BY low NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
FROM gaps WHERE n_missing IS NULL OR n_missing > 0
"""

JSON_INFER_LOAD_SQL = f"""
WITH {VERSIONS_CTE},
loaded AS (
    SELECT fetch_id, jira, record -> 'fields' AS f, {text_at("record", "$.fields.created")} AS created_text
    FROM checked WHERE jira IS NOT NULL
)
SELECT fetch_id, jira AS issue_key, {parse_utc_timestamp("created_text")} AS created,
       CASE WHEN {json_kind("json_type(f, '$.customfield_10001')")} = 'number'
            THEN (f ->> 'customfield_10001')::DOUBLE END AS cost,
       CASE WHEN json_type(f, '$.customfield_10008') = 'BOOLEAN'
            THEN (f ->> 'customfield_10008')::BOOLEAN END AS validated,
       CASE WHEN json_type(f, '$.timetracking.timeSpentSeconds') LIKE '%BIGINT'
            THEN (f ->> '$.timetracking.timeSpentSeconds')::BIGINT END AS seconds_spent,
       {text_at("f", "$.customfield_10004.child.value")} AS sub_sector,
       CASE WHEN json_type(f, '$.labels') = 'ARRAY'
            THEN [{text_at("tag", "$")} FOR tag IN json_extract(f, '$.labels[*]')] END AS labels
FROM loaded
"""

ISSUE_QUARANTINE_SQL = f"""
WITH {VERSIONS_CTE}, copies AS (SELECT fetch_id, count(*) AS n_copies FROM issue_feed GROUP BY fetch_id)
SELECT fetch_id, c.project_key, fetched_at,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_payload' WHEN record IS NULL THEN 'not_json'
            WHEN jira IS NULL THEN 'no_key' WHEN updated IS NULL THEN 'bad_updated'
            WHEN type_name IS NULL THEN 'no_type' WHEN t.name IS NULL THEN 'unlisted_type' END AS reason,
       n_copies
FROM checked c JOIN copies USING (fetch_id)
LEFT JOIN issue_types t ON t.project_key = c.project_key AND t.name = c.type_name
WHERE reason IS NOT NULL
"""

ISSUE_VERSION_HISTORY_SQL = f"""
WITH {VERSIONS_CTE},
states AS (FROM versions QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY project_key, jira, updated))
SELECT project_key, jira, updated AS valid_from, lead(updated) OVER issue AS valid_to,
       (row_number() OVER issue)::INT AS version_no, fetch_id, type_name, status,
       version_no > 1 AND type_name IS DISTINCT FROM lag(type_name) OVER issue AS type_changed
FROM states WINDOW issue AS (PARTITION BY project_key, jira ORDER BY updated)
"""

TYPE_CATALOG_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY project_key, lower(table_name)) AS n_sharing
FROM (
    SELECT project_key, name AS type_name, {sanitize_name_sql("name")} || if(subtask, '_subtask', '') AS table_name
    FROM issue_types
)
"""

_CURRENT_ISSUES = f"WITH {LATEST_VERSIONS_CTE} SELECT project_key, jira, type_name, updated FROM newest"

PROJECT_FILTER_SQL = f"{_CURRENT_ISSUES} WHERE project_key = {BUSIEST_PROJECT}"

TYPE_FILTER_SQL = f"{_CURRENT_ISSUES} WHERE type_name = 'Anomalie'"

EXCLUDE_TYPES_SQL = f"{_CURRENT_ISSUES} WHERE type_name IS DISTINCT FROM 'Épopée'"

FLATTEN_ENVELOPE_SQL = f"""
WITH {FIELD_MEMBERS_CTE},
envelopes AS (FROM fetches WHERE json_type(record, '$.fields') = 'OBJECT'),
candidates AS (
    SELECT fetch_id, field_id AS member_name, 1 AS precedence, value FROM members
    UNION ALL SELECT fetch_id, 'jira', 0, record -> 'key' FROM envelopes
    UNION ALL SELECT fetch_id, 'id', 0, record -> 'id' FROM envelopes
    UNION ALL SELECT fetch_id, 'changelog', 2, record -> 'changelog' FROM envelopes
)
SELECT fetch_id, member_name, coalesce({json_kind("json_type(value)")}, 'null') AS kind,
       {text_at("value", "$")} AS text_value,
       if(kind = 'object', len(json_keys(value))::INT, {length_at("value", "$")}) AS n_children
FROM candidates QUALIFY precedence = max(precedence) OVER (PARTITION BY fetch_id, member_name)
"""

_NAMED_FIELDS = f"""
WITH {FIELD_MEMBERS_CTE},
named AS (
    SELECT fetch_id, coalesce({sanitize_name_sql("name")}, field_id) AS column_name, field_id,
           {text_at("value", "$")} AS text_value
    FROM members LEFT JOIN tracker_fields ON id = field_id
    QUALIFY place = max(place) OVER (PARTITION BY fetch_id, column_name)
),
wanted AS (FROM named WHERE column_name NOT IN ('Description', 'Suivi_temporel', 'etat', 'summary'))
"""

RENAME_AND_EXCLUDE_FIELDS_SQL = f"{_NAMED_FIELDS} FROM wanted"

RENAME_FIELDS_SQL = f"{_NAMED_FIELDS} SELECT column_name, field_id, count(*) AS n_records FROM named GROUP BY ALL"

EXCLUDE_FIELDS_SQL = f"""{_NAMED_FIELDS}
SELECT fetch_id, count(*) AS n_columns, coalesce(sum(strlen(text_value)), 0)::BIGINT AS text_bytes
FROM wanted GROUP BY fetch_id
"""

TIMESTAMPS_TO_UTC_SQL = f"""
WITH {FETCHES_CTE},
entered AS (SELECT fetch_id, {text_at("record", "$.fields.customfield_10002")} AS raw_text FROM fetches),
parsed AS (SELECT *, {parse_utc_timestamp("raw_text")} AS moment FROM entered WHERE raw_text IS NOT NULL)
SELECT fetch_id, raw_text, moment IS NOT NULL AS converted,
       coalesce(strftime(moment, '%Y-%m-%d %H:%M:%S.%f'), raw_text) AS utc_text
FROM parsed
"""
