"""DuckDB SQL equivalents of the `issue_checks` queries."""

from quayside.queries.shared_sql import (
    CHANGES_CTE,
    CURSORS_CTE,
    FIELD_MEMBERS_CTE,
    LATEST_VERSIONS_CTE,
    ROUTES_CTE,
    VERSIONS_CTE,
    json_kind,
)

_CURSOR_TEXT = "strftime(timezone('Pacific/Noumea', timezone('UTC', last_update)), '%Y/%m/%d %H:%M') AS cursor_text"

SYNC_CURSOR_SQL = f"""
WITH projects AS (SELECT project_key FROM issue_types UNION SELECT project_key FROM stored_issues)
SELECT project_key, count(DISTINCT type_name) AS n_tables, count(row_id) AS n_rows, max(mise_a_jour) AS last_update,
       {_CURSOR_TEXT}, if(last_update IS NULL, 'full', 'incremental') AS load_kind
FROM projects LEFT JOIN stored_issues USING (project_key) GROUP BY project_key
"""

HIGH_WATER_MARK_SQL = """
SELECT project_key, max(mise_a_jour) AS last_update, date_trunc('minute', last_update) AS "cursor"
FROM stored_issues GROUP BY project_key
"""

FORMAT_CURSOR_SQL = f"""
SELECT project_key, type_name, max(mise_a_jour) AS last_update, {_CURSOR_TEXT}
FROM stored_issues GROUP BY project_key, type_name
"""

UPDATED_SINCE_SQL = f"""
WITH {VERSIONS_CTE}, {CURSORS_CTE}
SELECT fetch_id, project_key, jira, updated FROM versions LEFT JOIN cursors USING (project_key)
WHERE since IS NULL OR updated > since
"""

CHANGED_KEYS_SQL = f"""
WITH {VERSIONS_CTE}, {CURSORS_CTE}
SELECT DISTINCT project_key, jira FROM versions JOIN cursors USING (project_key) WHERE updated > since
"""

SYNC_CHANGE_PLAN_SQL = f"""
WITH {CHANGES_CTE}
SELECT project_key, jira, updated, c.type_name, count(row_id) AS n_stored,
       CASE WHEN count(subtask) = 0 THEN if(n_stored = 0, 'skip', 'drop')
            WHEN n_stored = 0 THEN 'insert'
            WHEN NOT bool_or(s.type_name = c.type_name) THEN 'move'
            WHEN bool_or(mise_a_jour = updated) THEN 'refetch' ELSE 'update' END AS action
FROM changes c LEFT JOIN routes USING (project_key, type_name) LEFT JOIN stored_issues s USING (project_key, jira)
GROUP BY project_key, jira, updated, c.type_name
"""

ISSUE_RECONCILIATION_SQL = f"""
WITH {LATEST_VERSIONS_CTE}, {ROUTES_CTE}, {CURSORS_CTE},
source AS (
    SELECT project_key, jira, updated AS source_updated, subtask IS NOT NULL AS wanted
    FROM newest LEFT JOIN routes USING (project_key, type_name)
),
held AS (
    SELECT project_key, jira, max(mise_a_jour) AS stored_updated, true AS is_stored
    FROM stored_issues WHERE jira IS NOT NULL GROUP BY ALL
)
SELECT project_key, jira,
       CASE WHEN is_stored AND source_updated IS NULL THEN 'deleted'
            WHEN is_stored AND NOT wanted THEN 'unwanted'
            WHEN wanted AND is_stored IS NULL THEN 'missing'
            WHEN is_stored AND coalesce(stored_updated < source_updated, true) THEN 'stale'
            WHEN stored_updated > source_updated THEN 'ahead' END AS finding,
       source_updated, stored_updated, since IS NULL OR coalesce(source_updated > since, false) AS next_sync_repairs
FROM (FROM source FULL JOIN held USING (project_key, jira)) LEFT JOIN cursors USING (project_key)
WHERE finding IS NOT NULL
"""

FIELD_TYPE_CONFLICTS_SQL = f"""
WITH {FIELD_MEMBERS_CTE}
SELECT project_key, field_id, {json_kind("type")} AS kind, name AS display_name, count(*) AS n_records,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members LEFT JOIN tracker_fields ON id = field_id WHERE value::VARCHAR NOT IN ('null', '{{}}')
GROUP BY 1, 2, 3, 4 QUALIFY count(*) OVER (PARTITION BY project_key, field_id) > 1
"""

FIELD_FILL_RATES_SQL = f"""
WITH {LATEST_VERSIONS_CTE},
totals AS (SELECT project_key, count(*) AS n_issues FROM newest GROUP BY project_key),
filled AS (
    SELECT project_key, m.key AS field_id, count(*) AS n FROM newest, json_each(record, '$.fields') m
    WHERE m.value::VARCHAR NOT IN ('null', '""', '[]', '{{}}') GROUP BY ALL
),
grid AS (SELECT *, unnest((SELECT list(id) FROM tracker_fields)) AS field_id FROM totals)
SELECT project_key, field_id, n_issues, coalesce(n, 0) AS n_filled, n_filled / n_issues AS fill_rate
FROM grid LEFT JOIN filled USING (project_key, field_id)
"""
