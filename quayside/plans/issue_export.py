"""Export issues to a warehouse, one table per issue type."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, StringType, VariantType

from quayside.operators.dictionaries import filter_by_projects, map_types_to_tables
from quayside.operators.schemas import conform_to_schema, rewrite_type
from quayside.session import collect_metadata, run_concurrently
from quayside.sinks.target import Dataset
from quayside.sinks.type_tables import TypeTables
from quayside.sinks.writer import WriteResult, WriteSettings, write_table


def cast_unsupported_types(df: DataFrame) -> DataFrame:
    """Cast variant (mixed-type) and NullType (always-null) fields to string, as few warehouses support them."""
    unsupported_types = (VariantType, NullType)
    return conform_to_schema(
        df,
        rewrite_type(
            df.schema,
            lambda dtype: (
                StringType() if isinstance(dtype, unsupported_types) else dtype
            ),
        ),
    )


def export_tables(
    tables: TypeTables,
    issue_types_df: DataFrame,
    dataset: Dataset,
    projects: Collection[str] | None = None,
    settings: WriteSettings = WriteSettings(),
) -> dict[str, WriteResult]:
    """Write the issues of `projects` (all projects if None) to `dataset`, with one verified write per table name.

    Projects with the same issue type share a table, and `_issue.project_key` distinguishes their rows.
    Names that differ only by case also share a table, as most warehouses are case-insensitive. For types
    in `issue_types_df` with no issues, existing tables in `dataset` are emptied and no new ones are created.
    """

    def is_selected(project: str) -> bool:
        return projects is None or project in projects

    def export_table(name: str) -> WriteResult:
        issues_df = tables.stored(
            lambda project, table_name: is_selected(project)
            and table_name.lower() == name.lower()
        )
        return write_table(
            cast_unsupported_types(issues_df), dataset.table(name), settings
        )

    dataset.create()
    populated_tables = {
        name.lower(): name for project, name in tables.names() if is_selected(project)
    }
    table_name_rows = collect_metadata(
        map_types_to_tables(filter_by_projects(issue_types_df, projects))
        .select("table_name")
        .distinct(),
        "issue types",
    )
    existing_tables = {
        name.lower(): name
        for (name,) in table_name_rows
        if dataset.table(name).exists()
    }
    table_names = sorted((populated_tables | existing_tables).values())
    return dict(
        zip(table_names, run_concurrently(tables.spark, export_table, table_names))
    )
