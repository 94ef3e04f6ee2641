"""Tests for issue tracker ingestion. Requests are handled in-process, so no port is opened."""

from __future__ import annotations

import json
import re
import sys
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import product
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlparse

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from quayside.plans.issue_sync import SyncSettings, sync_issues
from quayside.session import create_local_df
from quayside.sinks.issue_tables import IssueTables
from quayside.sources.tracker import IncompleteHarvestError, Tracker
from quayside.sources.tracker_client import TrackerClient
from tests.support import assert_rows, record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy token for tests.
TOKEN = "not-a-real-token"


@dataclass
class FakeTrackerServer:
    """A fake tracker API with one project that returns up to `most` issues per page."""

    issues: list[dict]
    most: int = 100
    fails_at: int | None = None
    skips_at: int | None = None

    def __call__(self, request) -> bytes:
        assert request.get_header("Authorization") == f"Bearer {TOKEN}"
        url = urlparse(request.full_url)
        responses = {
            "field": [{"id": "updated", "name": "Mise à jour"}],
            "project": [{"key": "T"}],
            "project/T": {"issueTypes": [{"name": "Bug", "subtask": False}]},
        }
        resource = url.path.removeprefix("/rest/api/2/")
        return json.dumps(
            responses[resource]
            if resource in responses
            else self.search(dict(parse_qsl(url.query)))
        ).encode()

    def search(self, params: dict) -> dict:
        assert (params["fields"], params["expand"]) == ("*all", "changelog")
        cursor = re.fullmatch(
            r'project = "T"(?: AND updated > "(.*)")? ORDER BY key ASC', params["jql"]
        )[1]
        since = (
            datetime.strptime(cursor, "%Y/%m/%d %H:%M").isoformat() + ".000+1100"
            if cursor
            else ""
        )
        matches = [issue for issue in self.issues if issue["fields"]["updated"] > since]
        offset = int(params["startAt"])
        if offset == self.fails_at:
            raise HTTPError("search", 403, "Forbidden", None, None)
        offset += offset == self.skips_at
        return {
            "total": len(matches),
            "issues": matches[
                offset : offset + min(self.most, int(params["maxResults"]))
            ],
        }


def issues(count: int) -> list[dict]:
    timestamps = (datetime(2024, 6, 1) + timedelta(minutes=i) for i in range(count))
    return [
        record(f"T-{i}", updated=f"{timestamp.isoformat()}.000+1100")
        for i, timestamp in enumerate(timestamps)
    ]


def make_client(handler) -> TrackerClient:
    return TrackerClient(
        "https://tracker.invalid/", TOKEN, retry_pauses=(0, 0), send=handler
    )


@pytest.fixture
def tables(spark, tmp_path):
    return IssueTables(spark, str(tmp_path))


def test_incremental_sync_fetches_only_changed_issues(spark, tables):
    assert (
        sync_issues(
            Tracker(spark, make_client(FakeTrackerServer(issues(250), most=60))), tables
        ).n_written
        == 250
    )
    assert (
        sync_issues(
            Tracker(spark, make_client(FakeTrackerServer(issues(350)))), tables
        ).n_written
        == 100
    )
    assert sorted(row.jira for row in tables.read().collect()) == sorted(
        issue["key"] for issue in issues(350)
    )


def test_fetch_error_aborts_sync_before_any_write(spark, tables):
    with pytest.raises(PySparkException, match="Forbidden"):
        sync_issues(
            Tracker(spark, make_client(FakeTrackerServer(issues(250), fails_at=200))),
            tables,
            SyncSettings(["T"]),
        )
    assert not tables.names()


def test_sync_fails_when_pagination_skips_an_issue(spark, tables):
    tracker = Tracker(
        spark, make_client(FakeTrackerServer(issues(250), skips_at=100)), attempts=2
    )
    with pytest.raises(IncompleteHarvestError, match="T: received 249 of 250"):
        sync_issues(tracker, tables)
    assert not tables.names()


def test_retries_only_incomplete_project_scan(spark, tmp_path):
    def handle_request(request) -> bytes:
        params = dict(parse_qsl(urlparse(request.full_url).query))
        project = params["jql"].split('"')[1]
        if params["startAt"] == "0":
            (tmp_path / f"{project}-{uuid.uuid4()}").touch()
        is_first_attempt = len(list(tmp_path.glob(f"{project}-*"))) == 1
        server = FakeTrackerServer(
            issues(150), skips_at=100 if project == "U" and is_first_attempt else None
        )
        return json.dumps(
            server.search(params | {"jql": params["jql"].replace('"U"', '"T"')})
        ).encode()

    cursors_df = create_local_df(spark, [], "project_key string, cursor timestamp_ntz")
    records_df = Tracker(spark, make_client(handle_request)).records(
        ["T", "U"], cursors_df
    )
    assert_rows(
        records_df.select("project_key", "jira"),
        product("TU", [issue["key"] for issue in issues(150)]),
    )
    assert sorted(marker_file.name[0] for marker_file in tmp_path.iterdir()) == [
        "T",
        "U",
        "U",
    ]


@pytest.mark.parametrize(("status", "n_requests"), [(429, 3), (503, 3), (401, 1)])
def test_retries_only_transient_errors(status, n_requests):
    requests = []

    def raise_http_error(request):
        requests.append(request)
        raise HTTPError("field", status, "No", None, None)

    with pytest.raises(HTTPError):
        make_client(raise_http_error).get("field")
    assert len(requests) == n_requests


def test_client_repr_omits_token():
    assert TOKEN not in repr(make_client(FakeTrackerServer([])))
