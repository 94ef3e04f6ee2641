"""DuckDB SQL equivalents of the `issue_analytics` queries."""

from quayside.queries.shared_sql import CURRENT_ROWS_CTE

_EVENTS_CTE = f"""{CURRENT_ROWS_CTE},
histories AS (
    SELECT project_key, jira, type_name, creation, unnest(changelog.histories) AS history,
           (generate_subscripts(changelog.histories, 1) - 1)::INT AS history_no
    FROM current_rows
),
items AS (
    SELECT *, unnest(history.items) AS item, (generate_subscripts(history.items, 1) - 1)::INT AS item_no FROM histories
)"""

CHANGELOG_EVENTS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT project_key, jira, history_no, item_no, history.created AS changed_at, history.author.name AS author,
       item.field AS field_name, item.fromstring AS from_value, item.tostring AS to_value
FROM items
"""

TIME_IN_STATUS_SQL = f"""
WITH {_EVENTS_CTE},
stays AS (
    SELECT project_key, type_name, jira, item.fromstring AS status,
           epoch_us(history.created) - epoch_us(lag(history.created, 1, creation) OVER issue) AS micros
    FROM items WHERE item.field = 'status' AND history.created IS NOT NULL
    WINDOW issue AS (PARTITION BY project_key, jira ORDER BY history.created, history_no, item_no)
)
SELECT project_key, type_name, status, count(*) AS n_stays, count(DISTINCT jira) AS n_issues,
       sum(micros) / 1e6 / 3600 AS total_hours, median(micros::DOUBLE) / 1e6 / 3600 AS median_hours
FROM stays WHERE status IS NOT NULL AND micros >= 0 GROUP BY ALL
"""

DAILY_BACKLOG_SQL = f"""
WITH {CURRENT_ROWS_CTE},
issues AS (
    SELECT project_key, timezone('Pacific/Noumea', timezone('UTC', creation))::DATE AS opened,
           CASE WHEN resolue IS NOT NULL
                THEN timezone('Pacific/Noumea', timezone('UTC', greatest(resolue, creation)))::DATE END AS resolved
    FROM current_rows WHERE creation IS NOT NULL
),
calendar AS (
    SELECT project_key,
           unnest(generate_series(min(opened), greatest(max(opened), max(resolved)), INTERVAL 1 DAY))::DATE AS local_day
    FROM issues GROUP BY project_key
)
SELECT project_key, local_day, count(*) FILTER (opened = local_day) AS n_opened,
       count(*) FILTER (resolved = local_day) AS n_resolved,
       count(*) FILTER (opened <= local_day AND coalesce(resolved > local_day, true)) AS n_open
FROM calendar JOIN issues USING (project_key) GROUP BY ALL
"""

ISSUE_HIERARCHY_ROOTS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT jira, parent.key AS above FROM stored_issues WHERE jira IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jira ORDER BY mise_a_jour DESC NULLS LAST, row_id DESC) = 1
),
rooted AS (
    SELECT jira, jira AS root_key, 0 AS depth FROM nodes WHERE above IS NULL OR above NOT IN (SELECT jira FROM nodes)
    UNION ALL SELECT n.jira, root_key, depth + 1 FROM rooted r JOIN nodes n ON n.above = r.jira
)
SELECT jira, root_key, depth, root_key IS NULL AS cyclic FROM nodes LEFT JOIN rooted USING (jira)
"""

LINKED_ISSUE_GROUPS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT jira FROM stored_issues WHERE jira IS NOT NULL),
links AS (
    SELECT jira AS a, link.outwardissue.key AS b FROM (SELECT jira, unnest(liens) AS link FROM stored_issues)
    WHERE a IN (FROM nodes) AND b IN (FROM nodes)
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT jira, jira AS origin FROM nodes
    UNION SELECT b, origin FROM reached JOIN edges ON a = jira WHERE origin < b
)
SELECT jira, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY jira
"""
