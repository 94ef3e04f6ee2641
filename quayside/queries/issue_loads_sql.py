"""DuckDB SQL equivalents of the `issue_loads` queries."""

from quayside.queries.shared_sql import (
    CHANGES_CTE,
    CURSORS_CTE,
    IS_CURRENT,
    IS_LATEST_VERSION,
    LATEST_VERSIONS_CTE,
    PAGES_CTE,
    ROUTES_CTE,
    VERSIONS_CTE,
    parse_utc_timestamp,
    sanitize_name_sql,
    length_at,
    local_time_to_utc,
    text_at,
)

ISSUE_FULL_LOAD_SQL = f"""
WITH {PAGES_CTE}, {ROUTES_CTE},
kept AS (
    SELECT project_key, jira, record, {parse_utc_timestamp("updated_text")} AS updated,
           {text_at("record", "$.fields.issuetype.name")} AS type_name,
           {text_at("record", "$.fields.customfield_10002")} AS entered
    FROM elements SEMI JOIN before_end USING (page_id)
    WHERE jira IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_key, jira ORDER BY updated DESC, page_id DESC, position DESC) = 1
),
members AS (
    SELECT project_key, jira, m.key AS id, m.id::BIGINT AS place, m.value FROM kept, json_each(record, '$.fields') m
    UNION ALL SELECT project_key, jira, 'jira', -2, record -> 'key' FROM kept
    UNION ALL SELECT project_key, jira, 'id', -1, record -> 'id' FROM kept
    UNION ALL SELECT project_key, jira, 'changelog', 1e18::BIGINT, record -> 'changelog' FROM kept
),
winners AS (
    SELECT project_key, jira, coalesce({sanitize_name_sql("name")}, id) AS column_name, value
    FROM members LEFT JOIN tracker_fields USING (id)
    QUALIFY place = max(place) OVER (PARTITION BY project_key, jira, column_name)
),
filled_columns AS (
    SELECT project_key, jira, array_to_string(list_sort(list(DISTINCT lower(column_name))), ',') AS filled
    FROM winners WHERE column_name <> 'Description' AND value::VARCHAR NOT IN ('null', '{{}}') GROUP BY ALL
)
SELECT project_key, jira, {sanitize_name_sql("type_name")} || if(subtask, '_subtask', '') AS table_name, updated,
       {local_time_to_utc("entered")} AS first_contact, filled
FROM kept JOIN routes USING (project_key, type_name) JOIN filled_columns USING (project_key, jira)
"""

ISSUE_INCREMENTAL_SYNC_SQL = f"""
WITH {CHANGES_CTE}
SELECT project_key, jira, type_name, mise_a_jour, intitule, etat.name AS status,
       len(changelog.histories)::INT AS n_histories
FROM stored_issues JOIN cursors USING (project_key) ANTI JOIN changes USING (project_key, jira)
WHERE since IS NOT NULL
UNION ALL
SELECT project_key, jira, type_name, updated, summary, status, {length_at("record", "$.changelog.histories")}
FROM changes SEMI JOIN routes USING (project_key, type_name)
"""

_SCHEDULED_RUNS = ",".join(
    f"""
seen_{run} AS (FROM versions WHERE fetched_at < '{landed_before}' QUALIFY {IS_LATEST_VERSION}),
cursors_{run} AS (SELECT project_key, date_trunc('minute', max(updated)) AS since FROM target_{run - 1} GROUP BY ALL),
changes_{run} AS (FROM seen_{run} LEFT JOIN cursors_{run} USING (project_key) WHERE since IS NULL OR updated > since),
target_{run} AS (
    FROM target_{run - 1} ANTI JOIN changes_{run} USING (project_key, jira)
    UNION ALL
    SELECT project_key, jira, type_name, updated, status
    FROM changes_{run} SEMI JOIN routes USING (project_key, type_name)
)"""
    for run, landed_before in enumerate(
        ["2024-03-01", "2024-05-01", "infinity"], start=1
    )
)

ISSUE_SCHEDULED_SYNC_SQL = f"""
WITH {VERSIONS_CTE}, {ROUTES_CTE},
target_0 AS (SELECT project_key, jira, type_name, updated, status FROM versions WHERE false), {_SCHEDULED_RUNS}
FROM target_3
"""

_CATALOG_RUNS = ",".join(f"""
cursors_{run} AS (SELECT project_key, date_trunc('minute', max(updated)) AS since FROM target_{run - 1} GROUP BY ALL),
changes_{run} AS (
    FROM (FROM versions WHERE fetched_at < '{landed_before}' QUALIFY {IS_LATEST_VERSION})
    LEFT JOIN cursors_{run} USING (project_key) WHERE since IS NULL OR updated > since
),
target_{run} AS (
    SELECT held.* FROM target_{run - 1} held JOIN cursors_{run} USING (project_key)
    ANTI JOIN changes_{run} USING (project_key, jira) WHERE since IS NOT NULL
    UNION ALL
    SELECT project_key, jira, type_name, updated, {length_at("record", "$.changelog.histories")}
    FROM changes_{run} SEMI JOIN routes USING (project_key, type_name)
),
report_{run} AS (
    SELECT {run} AS run_no, project_key, type_name, count(*) FILTER (is_after) AS n_rows,
           count(DISTINCT jira) FILTER (is_after) AS n_keys,
           coalesce(sum(histories) FILTER (is_after), 0)::BIGINT AS n_histories,
           max(updated) FILTER (is_after) AS last_update
    FROM (SELECT *, false AS is_after FROM target_{run - 1} UNION ALL SELECT *, true FROM target_{run})
    GROUP BY project_key, type_name
)""" for run, landed_before in enumerate(["2024-06-01", "infinity"], start=1))

ISSUE_CATALOG_SYNC_SQL = f"""
WITH {VERSIONS_CTE}, {ROUTES_CTE},
target_0 AS (
    SELECT project_key, jira, type_name, mise_a_jour AS updated, len(changelog.histories) AS histories
    FROM stored_issues
), {_CATALOG_RUNS}
FROM report_1 UNION ALL FROM report_2
"""

ISSUE_FULL_REFRESH_SQL = f"""
WITH {LATEST_VERSIONS_CTE},
listed AS (SELECT project_key, name AS type_name FROM issue_types),
held AS (
    SELECT project_key, type_name, count(*) AS n, list_distinct(list(jira)) AS keys FROM stored_issues GROUP BY ALL
),
loaded AS (
    SELECT project_key, type_name, count(*) AS n, list(jira) AS keys, max(updated) AS last_update
    FROM newest SEMI JOIN listed USING (project_key, type_name) GROUP BY ALL
)
SELECT project_key, type_name, coalesce(held.n, 0) AS rows_before, coalesce(loaded.n, 0) AS rows_after,
       coalesce(len(held.keys), 0) - coalesce(len(list_intersect(held.keys, loaded.keys)), 0) AS keys_gone,
       coalesce(len(loaded.keys), 0) - coalesce(len(list_intersect(held.keys, loaded.keys)), 0) AS keys_new,
       last_update
FROM (FROM listed UNION SELECT project_key, type_name FROM held)
LEFT JOIN held USING (project_key, type_name) LEFT JOIN loaded USING (project_key, type_name)
"""

ISSUE_REPAIR_SYNC_SQL = f"""
WITH {LATEST_VERSIONS_CTE}, {ROUTES_CTE},
wanted AS (FROM newest SEMI JOIN routes USING (project_key, type_name)),
held AS (
    SELECT project_key, jira, type_name, mise_a_jour AS updated, etat.name AS status, intitule AS summary
    FROM stored_issues
),
sound AS (
    FROM (FROM held QUALIFY count(*) OVER (PARTITION BY project_key, jira) = 1)
    SEMI JOIN wanted USING (project_key, jira, type_name, updated)
)
FROM sound
UNION ALL FROM held WHERE jira IS NULL
UNION ALL
SELECT project_key, jira, type_name, updated, status, summary FROM wanted ANTI JOIN sound USING (project_key, jira)
"""

FANOUT_BY_TYPE_SQL = f"""
WITH {LATEST_VERSIONS_CTE},
counts AS (SELECT project_key, coalesce(type_name, '') AS name, count(*) AS n FROM newest GROUP BY ALL)
SELECT project_key, name AS type_name,
       CASE WHEN subtask IS NULL THEN 'unlisted' WHEN name = 'Épopée' THEN 'excluded'
            WHEN n IS NULL THEN 'empty' ELSE 'written' END AS outcome,
       coalesce(n, 0) AS n_issues, if(outcome = 'written', n, 0) AS n_written
FROM counts FULL JOIN issue_types USING (project_key, name)
"""

ISSUE_TABLE_EXPORT_SQL = f"""
WITH {LATEST_VERSIONS_CTE}, {ROUTES_CTE}
SELECT lower({sanitize_name_sql("type_name")} || if(subtask, '_subtask', '')) AS table_name,
       'created' AS action, count(*) AS n_rows
FROM newest JOIN routes USING (project_key, type_name) GROUP BY ALL
"""

DELETE_CHANGED_KEYS_SQL = f"""
WITH {VERSIONS_CTE}, {CURSORS_CTE},
changed AS (SELECT DISTINCT project_key, jira, true AS gone FROM versions JOIN cursors USING (project_key)
            WHERE updated > since)
SELECT project_key, type_name, count(*) AS n_before, count(gone) AS n_deleted, n_before - n_deleted AS n_after
FROM stored_issues LEFT JOIN changed USING (project_key, jira) GROUP BY project_key, type_name
"""

FAMILY_KEY_REPAIR_SQL = f"""
SELECT project_key, jira, count(*) OVER issue AS n_rows, count(DISTINCT type_name) OVER issue AS n_types,
       row_id AS kept_row_id, type_name AS kept_type
FROM stored_issues WHERE jira IS NOT NULL
WINDOW issue AS (PARTITION BY project_key, jira)
QUALIFY n_rows > 1 AND {IS_CURRENT}
"""
