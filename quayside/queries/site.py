"""Site-specific settings and table access helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc

from quayside.operators.cursor import update_time
from quayside.operators.dictionaries import column_names
from quayside.operators.schemas import get_array_length, get_string_field
from quayside.operators.stored import UPDATE_COLUMN
from quayside.plans.issue_sync import SyncSettings
from quayside.scratch import ScratchDir
from quayside.sinks.issue_tables import IssueTables
from quayside.sinks.parquet import ParquetDataset
from quayside.sources.folder import (
    FolderSource,
    read_deduplicated_json,
    read_json_table,
    read_table,
)

# Primary key of each table in the permit registry.
REGISTRY_KEYS = {
    "permits": "permit_id",
    "fee_entries": "entry_id",
    "offices": "office_id",
}

# Maps field ids to the column names used by earlier runs.
STORED_COLUMNS = {"status": "etat", "summary": "intitule"}

# Epics and the long description field are excluded from the warehouse.
EXCLUDED_TYPES = ("Épopée",)
SYNC_SETTINGS = SyncSettings(
    exclude_fields=("Description",),
    exclude_types=EXCLUDED_TYPES,
    update_column=UPDATE_COLUMN,
)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_json_table(spark, data_dir, "issue_feed")


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the issue feed, deduplicated by `fetch_id`."""
    return read_deduplicated_json(spark, data_dir, "issue_feed", key="fetch_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_json_table(spark, data_dir, "search_pages")


def get_top_projects(feed_df: DataFrame, limit: int = 1) -> list[str]:
    """Return the keys of the projects with the most records, which warrant a dedicated run."""
    ranked_df = (
        feed_df.groupBy("project_key").count().orderBy(desc("count"), "project_key")
    )
    return [row.project_key for row in ranked_df.take(limit)]


def create_registry_source(
    spark: SparkSession, data_dir: str, source_name: str, upper_case: bool = False
) -> FolderSource:
    """Create a source from one database's catalog, backing each registry table with the export of the same name."""
    catalog_df = read_table(spark, data_dir, "source_tables").filter(
        col("source_name") == source_name
    )
    exports = {name.upper() if upper_case else name: name for name in REGISTRY_KEYS}
    return FolderSource(spark, data_dir, catalog_df, exports)


def create_temp_dataset(spark: SparkSession) -> ParquetDataset:
    return ParquetDataset(spark, f"{ScratchDir(spark, 'query').path}/warehouse")


def create_temp_issue_tables(spark: SparkSession) -> IssueTables:
    return IssueTables(spark, ScratchDir(spark, "query").path)


def seed_issue_tables(spark: SparkSession, data_dir: str) -> IssueTables:
    """Create temporary issue type tables seeded with the rows stored by earlier syncs."""
    tables = create_temp_issue_tables(spark)
    tables.restore(*read_tables(spark, data_dir, "stored_issues", "issue_types"))
    return tables


def select_issue_states(issues_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Select a summary of each issue row, resolving column names through the field dictionary `fields_df`."""
    names_by_field_id = column_names(fields_df)

    def get_field_text(field_id: str, *path: str) -> Column:
        candidate_columns = (
            names_by_field_id.get(field_id, field_id),
            STORED_COLUMNS[field_id],
        )
        return coalesce(
            *(
                get_string_field(issues_df.schema, name, *path)
                for name in candidate_columns
            )
        )

    return issues_df.select(
        "project_key",
        "jira",
        "type_name",
        update_time(issues_df.schema, UPDATE_COLUMN).alias("updated"),
        get_field_text("status", "name").alias("status"),
        get_field_text("summary").alias("summary"),
        get_array_length(issues_df.schema, "changelog", "histories").alias(
            "n_histories"
        ),
    )
