"""Start and monitor streaming queries. Each query resumes from its own checkpoint directory."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

# How long to block on one query before polling the others and logging progress.
_POLL_INTERVAL_SECONDS = 5


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query with a trigger `interval` such as "5 minutes". If omitted, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def rows_per_batch(query: StreamingQuery) -> dict[int, int]:
    """Return the input row count of each recent non-empty batch, keyed by batch ID."""
    return {
        progress.batchId: progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    }


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log row counts for batch IDs greater than `after`, and return the last logged batch ID."""
    row_counts = {
        batch_id: n_rows
        for batch_id, n_rows in rows_per_batch(query).items()
        if batch_id > after
    }
    for batch_id, n_rows in row_counts.items():
        log.info("Stream %s, batch %d: %d rows", query.id, batch_id, n_rows)
    return max(row_counts, default=after)


def await_all(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, logging the row count of each batch.

    If a query fails, the others are stopped and its exception is raised.
    """
    last_logged_ids = [-1] * len(queries)
    all_terminated = False
    try:
        while not all_terminated:
            all_terminated = all(
                [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
            )
            last_logged_ids = list(map(_log_batches, queries, last_logged_ids))
    finally:
        for query in queries:
            query.stop()
