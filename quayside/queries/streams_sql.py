"""DuckDB reference SQL for the results of `streams` once all input has been processed."""

from quayside.queries.replication_sql import LEDGER_FLOATS
from quayside.queries.shared_sql import (
    FIELD_MEMBERS_CTE,
    LATEST_VERSIONS_CTE,
    PAGES_CTE,
    ROUTES_CTE,
    VERSIONS_CTE,
    parse_utc_timestamp,
)

STREAM_ISSUE_UPSERT_SQL = f"""
WITH {LATEST_VERSIONS_CTE}, {ROUTES_CTE}
SELECT project_key, jira, type_name, updated, status, summary
FROM newest SEMI JOIN routes USING (project_key, type_name)
"""

STREAM_PAGE_LANDING_SQL = f"""
WITH {PAGES_CTE}
SELECT page_id, position, project_key, fetched_at, jira AS issue_key, {parse_utc_timestamp("updated_text")} AS updated FROM elements
"""

STREAM_TABLE_APPEND_SQL = f"SELECT entry_id, permit_id, office_id, {LEDGER_FLOATS}, booked_at, paid_by FROM fee_entries"

STREAM_FEED_HEALTH_SQL = f"""
WITH {VERSIONS_CTE}
SELECT project_key, updated::DATE AS update_day, count(*) AS n_versions,
       count(*) FILTER (fetched_at > updated + INTERVAL 24 HOUR) AS n_late,
       max(epoch_us(fetched_at) - epoch_us(updated)) AS max_lag_micros, max(updated) AS last_update
FROM versions GROUP BY ALL
"""

STREAM_FIELD_DISCOVERY_SQL = f"""
WITH {FIELD_MEMBERS_CTE}
SELECT project_key, field_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field_id IN (SELECT id FROM tracker_fields) AS in_dictionary
FROM members WHERE value::VARCHAR NOT IN ('null', '{{}}') GROUP BY project_key, field_id
"""
