"""DuckDB SQL equivalents of the queries in `copy_log`."""

_ATTEMPTS_CTE = """attempts AS (
    SELECT DISTINCT *,
           CASE WHEN modified_polls[1] > coalesce(modified_before, '-infinity') THEN 1
                WHEN modified_polls[2] > coalesce(modified_before, '-infinity') THEN 2
                WHEN modified_polls[3] > coalesce(modified_before, '-infinity') THEN 3 END AS confirmed_at,
           error_text IS NOT NULL OR (write_mode = 'overwrite' AND confirmed_at IS NULL) AS failed,
           NOT failed AND write_mode IN ('overwrite', 'append') AS refreshed
    FROM copy_log
)"""

WRITE_LANDING_AUDIT_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT attempt_id, table_id,
       CASE WHEN confirmed_at IS NOT NULL THEN 'landed'
            WHEN coalesce(modified_polls[1], modified_polls[2], modified_polls[3]) IS NULL THEN 'missing'
            ELSE 'unchanged' END AS verdict,
       confirmed_at
FROM attempts WHERE write_mode = 'overwrite' AND error_text IS NULL
"""

COPY_RUN_REPORT_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT run_id, min(started_at) AS started_at, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       coalesce(sum(source_rows) FILTER (refreshed), 0)::BIGINT AS rows_copied,
       coalesce(string_agg(DISTINCT table_name, ', ' ORDER BY table_name) FILTER (failed), '') AS failed_tables,
       if(n_failed = 0, 'ok', 'failed') AS status
FROM attempts LEFT JOIN source_tables USING (table_id) GROUP BY run_id
"""

STALE_REPLICA_REPORT_SQL = f"""
WITH {_ATTEMPTS_CTE},
refreshes AS (SELECT table_id, max(started_at) AS last_refresh FROM attempts WHERE refreshed GROUP BY table_id)
SELECT table_id, last_refresh,
       (SELECT count(*) FROM attempts a
        WHERE a.table_id = t.table_id AND failed
          AND started_at > coalesce(last_refresh, '-infinity')) AS failures_since,
       last_refresh IS NULL OR last_refresh + INTERVAL 168 HOUR < (SELECT max(started_at) FROM copy_log) AS overdue
FROM source_tables t LEFT JOIN refreshes USING (table_id)
"""

ROW_COUNT_ANOMALIES_SQL = f"""
WITH {_ATTEMPTS_CTE},
paired AS (
    SELECT attempt_id, table_id, source_rows,
           lag(source_rows) OVER (PARTITION BY table_id ORDER BY started_at, attempt_id) AS previous_rows
    FROM attempts WHERE source_rows IS NOT NULL
)
SELECT *, CASE WHEN source_rows = 0 AND previous_rows > 0 THEN 'emptied'
               WHEN 2 * source_rows::HUGEINT < previous_rows THEN 'shrunk'
               WHEN source_rows > 2 * previous_rows::HUGEINT THEN 'grown' END AS anomaly
FROM paired WHERE anomaly IS NOT NULL
"""
