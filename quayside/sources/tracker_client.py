"""HTTP client for the issue tracker, used on executors to fetch search pages."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of issues the tracker returns per search page.
PAGE_SIZE = 100

FETCHED_COLUMNS = "scan_id bigint, project_key string, start_at int, fetched_at timestamp_ntz, body string"


def send_over_http(request: Request) -> bytes:
    with urlopen(request, timeout=120) as response:
        return response.read()


def _is_transient(error: OSError) -> bool:
    return (
        not isinstance(error, HTTPError)
        or error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= 500
    )


@dataclass(frozen=True)
class TrackerClient:
    """Client for the REST API at `url`. Retries with backoff on timeouts, rate limiting and server errors."""

    url: str
    token: str = field(default="", repr=False)
    page_size: int = PAGE_SIZE
    retry_pauses: tuple[float, ...] = (2, 10, 60)
    send: Callable[[Request], bytes] = send_over_http

    def get(self, resource: str, **params: object) -> str:
        request = Request(
            f"{self.url.rstrip('/')}/rest/api/2/{resource}?{urlencode(params)}"
        )
        request.add_header("Accept", "application/json")
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        for delay in self.retry_pauses:
            try:
                return self.send(request).decode()
            except OSError as error:
                if not _is_transient(error):
                    raise
                time.sleep(delay)
        return self.send(request).decode()

    def pages(
        self, jql: str, start_at: int, stop_at: int | None
    ) -> Iterator[tuple[int, str]]:
        """Yield (offset, body) for each page from `start_at` until `stop_at` or the first empty page.

        The tracker may return fewer issues than requested, so the offset advances by the number received.
        """
        while stop_at is None or start_at < stop_at:
            page_size = (
                self.page_size
                if stop_at is None
                else min(self.page_size, stop_at - start_at)
            )
            body = self.get(
                "search",
                jql=jql,
                startAt=start_at,
                maxResults=page_size,
                fields="*all",
                expand="changelog",
            )
            n_issues = len(json.loads(body)["issues"])
            yield start_at, body
            if not n_issues:
                return
            start_at += n_issues

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch the pages in each offset range, for use with `mapInArrow`.

        Input rows are (scan_id, project_key, search, start_at, stop_at); the output schema is `FETCHED_COLUMNS`.
        """
        for offset_range in (
            offset_range for batch in batches for offset_range in batch.to_pylist()
        ):
            for start_at, body in self.pages(
                offset_range["search"],
                offset_range["start_at"],
                offset_range["stop_at"],
            ):
                yield pa.record_batch(
                    {
                        "scan_id": [offset_range["scan_id"]],
                        "project_key": [offset_range["project_key"]],
                        "start_at": pa.array([start_at], pa.int32()),
                        "fetched_at": [datetime.now(UTC).replace(tzinfo=None)],
                        "body": [body],
                    }
                )
