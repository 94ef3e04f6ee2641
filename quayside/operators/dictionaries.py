"""Tracker metadata lookups that map fields to column names and issue types to tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, when

from quayside.functions.names import clean_name
from quayside.operators.keyed import join_lookup
from quayside.session import collect_metadata

# Table name suffix for subtask issue types.
SUBTASK_SUFFIX = "_subtask"

# An issue type is identified by its exact name within a project.
TYPE_KEY = ["project_key", "type_name"]


def map_fields_to_columns(fields: DataFrame) -> DataFrame:
    """Map field definitions (`id`, `name`) to (`field_id`, `column_name`)."""
    return fields.select(
        col("id").alias("field_id"), clean_name(col("name")).alias("column_name")
    )


def column_names(fields: DataFrame) -> dict[str, str]:
    """Collect the result of `map_fields_to_columns` into a dict for building a projection."""
    return dict(
        collect_metadata(map_fields_to_columns(fields), "fields in the dictionary")
    )


def map_types_to_tables(types: DataFrame) -> DataFrame:
    """Map issue types (`project_key`, `name`, `subtask`) to (`project_key`, `type_name`, `table_name`)."""
    suffix = when(col("subtask"), SUBTASK_SUFFIX).otherwise("")
    table_name = concat(clean_name(col("name")), suffix)
    return types.select(
        "project_key", col("name").alias("type_name"), table_name.alias("table_name")
    )


def filter_by_projects(df: DataFrame, projects: Collection[str] | None) -> DataFrame:
    """Return the rows for the given projects, or all rows if `projects` is None."""
    return (
        df if projects is None else df.filter(col("project_key").isin(list(projects)))
    )


def filter_by_type(df: DataFrame, type_name: str) -> DataFrame:
    return df.filter(col("type_name") == type_name)


def filter_out_types(df: DataFrame, type_names: Collection[str]) -> DataFrame:
    """Drop rows whose type exactly matches one of `type_names`. Rows with a null type are kept."""
    return df.filter(isnull("type_name") | ~col("type_name").isin(list(type_names)))


def with_routed_flag(
    issues: DataFrame, types: DataFrame, exclude_types: Collection[str] = ()
) -> DataFrame:
    """Add `routed`, which is true if the issue's type is defined in its project and is not excluded."""
    routes_df = filter_out_types(
        types.selectExpr("project_key", "name AS type_name", "true AS routed"),
        exclude_types,
    )
    return join_lookup(issues, routes_df, TYPE_KEY).fillna(False, ["routed"])
