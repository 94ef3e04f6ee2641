"""Live issue tracker source. Search pages are fetched on executors and materialized once before downstream use."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
)

from quayside.functions.times import TRACKER_ZONE, cursor_text
from quayside.operators.cursor import with_cursor
from quayside.operators.pages import audit_scans, with_page_summary, unpack_pages
from quayside.operators.schemas import union_by_name
from quayside.scratch import materialize
from quayside.session import collect_metadata, create_local_df
from quayside.sources.tracker_client import FETCHED_COLUMNS, TrackerClient

log = logging.getLogger(__name__)


class IncompleteHarvestError(RuntimeError):
    """Raised when issues shift between pages mid-scan. Loading the result could advance the cursor past a missed issue."""


class Tracker:
    """Issue source that queries `client` over up to `connections` concurrent connections, in time zone `zone`.

    If issues shift between pages during a project's scan, the scan is retried, up to `attempts` attempts in total.
    """

    def __init__(
        self,
        spark: SparkSession,
        client: TrackerClient,
        connections: int = 8,
        zone: str = TRACKER_ZONE,
        attempts: int = 3,
    ):
        self.spark = spark
        self.client = client
        self.connections = connections
        self.zone = zone
        self.attempts = attempts

    def fields(self) -> DataFrame:
        rows = [
            (field["id"], field["name"])
            for field in json.loads(self.client.get("field"))
        ]
        return create_local_df(self.spark, rows, "id string, name string")

    def types(self, projects: Collection[str] | None) -> DataFrame:
        rows = [
            (project_key, issue_type["name"], issue_type["subtask"])
            for project_key in self._keys(projects)
            for issue_type in json.loads(
                self.client.get(f"project/{quote(project_key, safe='')}")
            )["issueTypes"]
        ]
        return create_local_df(
            self.spark, rows, "project_key string, name string, subtask boolean"
        )

    def records(
        self, projects: Collection[str] | None, watermarks: DataFrame
    ) -> DataFrame:
        return unpack_pages(self.harvest(projects, watermarks))

    def harvest(
        self, projects: Collection[str] | None, watermarks: DataFrame
    ) -> DataFrame:
        """Fetch and materialize the search pages for issues updated after each project's cursor in `watermarks`.

        A failed request or an incomplete scan raises an error here, before any table is written.
        """
        scans_df = self._scans(projects, watermarks)
        complete_dfs = []
        for _ in range(self.attempts):
            pages_df = self._pages(scans_df)
            incomplete_scans = collect_metadata(
                audit_scans(pages_df).filter("NOT complete").join(scans_df, "scan_id"),
                "projects",
            )
            is_incomplete = col("scan_id").isin(
                [scan.scan_id for scan in incomplete_scans]
            )
            complete_dfs.append(pages_df.filter(~is_incomplete))
            if not incomplete_scans:
                return union_by_name(complete_dfs)
            error_details = "; ".join(
                f"{scan.project_key}: received {scan.n_keys} of {scan.announced}"
                for scan in incomplete_scans
            )
            log.warning(
                "Issues moved between pages during the harvest. %s", error_details
            )
            scans_df = scans_df.filter(is_incomplete)
        raise IncompleteHarvestError(error_details)

    def _pages(self, scans_df: DataFrame) -> DataFrame:
        """Fetch each scan's first page to get the total issue count, then fetch the remaining pages in parallel."""
        page_size = self.client.page_size
        first_pages_df = self._fetch(
            scans_df.selectExpr("*", "0 AS start_at", f"{page_size} AS stop_at")
        )
        pending_scans_df = (
            with_page_summary(first_pages_df)
            .groupBy("scan_id")
            .agg(F.max("total").alias("total"), F.min("n_issues").alias("fewest"))
            .filter("fewest > 0")
        )
        # The last offset range is unbounded: it reads until an empty page to pick up issues added during the scan.
        stop_at = f"if(start_at + {page_size} < total, start_at + {page_size}, NULL) AS stop_at"
        offset_ranges_df = (
            scans_df.join(pending_scans_df, "scan_id")
            .selectExpr(
                "*",
                f"explode(sequence({page_size}, greatest(int(total) - 1, {page_size}), {page_size})) AS start_at",
            )
            .selectExpr(*scans_df.columns, "start_at", stop_at)
        )
        return first_pages_df.union(self._fetch(offset_ranges_df)).selectExpr(
            "shiftleft(scan_id, 32) + start_at AS page_id", "*"
        )

    def _keys(self, projects: Collection[str] | None) -> list[str]:
        if projects is None:
            projects = [
                project["key"] for project in json.loads(self.client.get("project"))
            ]
        return sorted(set(projects))

    def _scans(
        self, projects: Collection[str] | None, watermarks: DataFrame
    ) -> DataFrame:
        """Build one JQL query per project. Ordering by key keeps pagination stable if an issue is updated mid-scan."""
        scans_df = create_local_df(
            self.spark,
            enumerate(self._keys(projects)),
            "scan_id bigint, project_key string",
        )
        project_filter = format_string(
            'project = "%s"', regexp_replace("project_key", r'["\\]', r"\\$0")
        )
        updated_filter = concat(
            lit('AND updated > "'), cursor_text(col("cursor"), self.zone), lit('"')
        )
        jql = concat_ws(" ", project_filter, updated_filter, lit("ORDER BY key ASC"))
        return with_cursor(scans_df, watermarks).select(
            "scan_id", "project_key", jql.alias("search")
        )

    def _fetch(self, offset_ranges_df: DataFrame) -> DataFrame:
        return materialize(
            offset_ranges_df.repartition(self.connections).mapInArrow(
                self.client.fetch, FETCHED_COLUMNS
            )
        )
