"""DuckDB SQL fragments shared by the reference queries. They are independent of the Spark code."""

from __future__ import annotations

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))"

# DuckDB has no NFKD normalization. These characters occur in names and need more than accent stripping.
_COMPATIBILITY_FORMS = {"²": "2", "ﬁ": "fi"}


def text_at(document: str, path: str) -> str:
    """Build SQL that extracts the string at a JSON path, or null for any other type."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def length_at(document: str, path: str) -> str:
    """Build SQL that returns the length of the array at a JSON path, or null for any other type."""
    return f"CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_array_length({document}, '{path}')::INT END"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def json_kind(json_type: str) -> str:
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN {json_type} = 'VARCHAR' THEN 'string' ELSE lower({json_type}) END"""


def parse_utc_timestamp(expr: str) -> str:
    """Build SQL that parses a tracker timestamp to UTC, or returns null if the format does not match."""
    offset = rf"coalesce(try_cast(replace(regexp_extract({expr}, '[+-]\d\d:?\d\d$'), ':', '') AS INT), 0)"
    local_timestamp = rf"try_cast(regexp_extract({expr}, '^[^.]*\.\d+') AS TIMESTAMP)"
    offset_minutes = f"{offset} // 100 * 60 + {offset} % 100"
    return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN {local_timestamp} - to_minutes({offset_minutes}) END"


def local_time_to_utc(expr: str) -> str:
    """Build SQL that converts a +1100 tracker timestamp to a UTC string and leaves other strings unchanged."""
    utc_text = f"strftime({parse_utc_timestamp(expr)}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"coalesce(CASE WHEN ends_with({expr}, '+1100') THEN {utc_text} END, {expr})"


def sanitize_name_sql(expr: str) -> str:
    for character, replacement in _COMPATIBILITY_FORMS.items():
        expr = f"replace({expr}, '{character}', '{replacement}')"
    sanitized = f"regexp_replace(strip_accents({expr}), '[^A-Za-z0-9_]', '_', 'g')"
    return rf"left(regexp_replace({sanitized}, '^(\d|$)', '_\1'), 128)"


FETCHES_CTE = f"fetches AS (SELECT *, {json_object('payload')} AS record FROM (SELECT DISTINCT * FROM issue_feed))"

FIELD_MEMBERS_CTE = f"""{FETCHES_CTE},
members AS (
    SELECT fetch_id, project_key, fetched_at, m.id AS place, m.key AS field_id, m.type, m.value
    FROM fetches, json_each(record, '$.fields') m
    WHERE json_type(record, '$.fields') = 'OBJECT'
)"""

VERSIONS_CTE = f"""{FETCHES_CTE},
checked AS (
    SELECT *, {parse_utc_timestamp("updated_text")} AS updated
    FROM (
        SELECT *,
               {text_at("record", "$.key")} AS jira,
               {text_at("record", "$.fields.updated")} AS updated_text,
               {text_at("record", "$.fields.issuetype.name")} AS type_name,
               {text_at("record", "$.fields.status.name")} AS status,
               {text_at("record", "$.fields.summary")} AS summary
        FROM fetches
    )
),
versions AS (SELECT * FROM checked WHERE jira IS NOT NULL AND updated IS NOT NULL)"""

IS_LATEST_VERSION = "row_number() OVER (PARTITION BY project_key, jira ORDER BY updated DESC, fetch_id DESC) = 1"

LATEST_VERSIONS_CTE = (
    f"{VERSIONS_CTE},\nnewest AS (SELECT * FROM versions QUALIFY {IS_LATEST_VERSION})"
)

BUSIEST_PROJECT = "(SELECT project_key FROM issue_feed GROUP BY ALL ORDER BY count(*) DESC, project_key LIMIT 1)"

ROUTES_CTE = "routes AS (SELECT project_key, name AS type_name, subtask FROM issue_types WHERE name <> 'Épopée')"

CURSORS_CTE = """cursors AS (
    SELECT project_key, date_trunc('minute', max(mise_a_jour)) AS since FROM stored_issues GROUP BY project_key
)"""

CHANGES_CTE = f"""{LATEST_VERSIONS_CTE}, {ROUTES_CTE}, {CURSORS_CTE},
changes AS (SELECT * FROM newest LEFT JOIN cursors USING (project_key) WHERE since IS NULL OR updated > since)"""

IS_CURRENT = "row_number() OVER (PARTITION BY project_key, jira ORDER BY mise_a_jour DESC NULLS LAST, row_id DESC) = 1"

CURRENT_ROWS_CTE = f"current_rows AS (SELECT * FROM stored_issues WHERE jira IS NOT NULL QUALIFY {IS_CURRENT})"

PAGES_CTE = f"""responses AS (
    SELECT *, {length_at("page", "$.issues")} AS n_issues
    FROM (SELECT *, {json_object("body")} AS page FROM search_pages)
),
ends AS (SELECT scan_id, min(start_at) AS end_at FROM responses WHERE n_issues = 0 GROUP BY scan_id),
before_end AS (
    SELECT * FROM responses LEFT JOIN ends USING (scan_id)
    WHERE n_issues IS NOT NULL AND (end_at IS NULL OR start_at < end_at)
),
counting AS (SELECT * FROM before_end QUALIFY page_id = max(page_id) OVER (PARTITION BY scan_id, start_at)),
elements AS (
    SELECT *, {text_at("record", "$.key")} AS jira, {text_at("record", "$.fields.updated")} AS updated_text
    FROM (
        SELECT page_id, scan_id, project_key, start_at, fetched_at, e.key::INT AS position, e.value AS record
        FROM responses, json_each(page, '$.issues') e
        WHERE n_issues > 0
    )
)"""
