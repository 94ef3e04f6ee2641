"""Source interface for issue syncs, with implementations that read from the landing zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.operators.dictionaries import filter_by_projects
from quayside.operators.pages import pages_before_end, unpack_pages
from quayside.operators.records import validate_records
from quayside.sources.folder import read_json_table, read_table


class IssueSource(Protocol):
    def fields(self) -> DataFrame:
        """Return the field dictionary as (`id`, `name`)."""

    def types(self, projects: Collection[str] | None) -> DataFrame:
        """Return the issue types for `projects` as (`project_key`, `name`, `subtask`)."""

    def records(
        self, projects: Collection[str] | None, watermarks: DataFrame
    ) -> DataFrame:
        """Return validated records for `projects`. Records at or before the high `watermarks` may be omitted."""


@dataclass(frozen=True)
class _LandedSource:
    table_name: ClassVar[str]
    landed: DataFrame
    field_list: DataFrame
    type_list: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read the landing table, `tracker_fields` and `issue_types` from `folder`."""
        fields_df, types_df = (
            read_table(spark, folder, name)
            for name in ("tracker_fields", "issue_types")
        )
        return cls(read_json_table(spark, folder, cls.table_name), fields_df, types_df)

    def landed_before(self, cutoff: str) -> Self:
        """Return a copy with only rows fetched before a UTC `cutoff` like "2024-03-01 06:00", to replay past runs."""
        return replace(
            self,
            landed=self.landed.filter(
                col("fetched_at") < lit(cutoff).cast("timestamp_ntz")
            ),
        )

    def fields(self) -> DataFrame:
        return self.field_list

    def types(self, projects: Collection[str] | None) -> DataFrame:
        return filter_by_projects(self.type_list, projects)


class LandedFeedSource(_LandedSource):
    """Source backed by individually ingested issue records; see `operators.records`."""

    table_name = "issue_feed"

    def records(
        self, projects: Collection[str] | None, watermarks: DataFrame
    ) -> DataFrame:
        return validate_records(filter_by_projects(self.landed, projects))


class LandedPagesSource(_LandedSource):
    """Source backed by raw paginated search responses; see `operators.pages`."""

    table_name = "search_pages"

    def records(
        self, projects: Collection[str] | None, watermarks: DataFrame
    ) -> DataFrame:
        return unpack_pages(pages_before_end(filter_by_projects(self.landed, projects)))
