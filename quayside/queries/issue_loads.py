"""Queries that load tracker issues into per-type tables and maintain those tables."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quayside.functions.names import spark_identifier, spark_literal
from quayside.operators.cursor import update_time
from quayside.operators.dictionaries import TYPE_KEY, column_names
from quayside.operators.schemas import get_array_length, get_string_field, union_by_name
from quayside.operators.shaping import ROUTE
from quayside.operators.stored import UPDATE_COLUMN
from quayside.plans import maintenance
from quayside.plans.issue_export import export_tables
from quayside.plans.issue_sync import repair_issues, sync_issues
from quayside.queries.site import (
    EXCLUDED_TYPES,
    SYNC_SETTINGS,
    select_issue_states,
    create_temp_dataset,
    create_temp_issue_tables,
    read_feed,
    read_tables,
    seed_issue_tables,
)
from quayside.reports.profiles import count_values
from quayside.reports.syncs import compare_tables, summarize_fanout
from quayside.scratch import ScratchDir, materialize
from quayside.session import create_local_df
from quayside.sinks.catalog import CatalogDataset
from quayside.sinks.issue_tables import CatalogIssueTables
from quayside.sources.folder import read_table
from quayside.sources.issues import LandedFeedSource, LandedPagesSource

# Cutoff dates for the scheduled runs before the final one, which reads the whole feed.
EARLIER_RUN_DATES = ("2024-03-01", "2024-05-01")

# Cutoff date for the first of the two catalog syncs.
FIRST_CATALOG_RUN_DATE = "2024-06-01"

# ID of a custom field that holds a manually entered timestamp.
FIRST_CONTACT_FIELD_ID = "customfield_10002"

_COLUMN_STATS_SCHEMA = """
    project_key string, table_name string, column_name string, data_type string, n_rows bigint, n_values bigint
"""


def _list_populated_columns(df: DataFrame) -> Column:
    names = sorted((name for name in df.columns if name != ROUTE), key=str.lower)
    name_exprs = (
        f"nvl2({spark_identifier(name)}, {spark_literal(name.lower())}, NULL)"
        for name in names
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def issue_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw search pages into empty type tables and report each issue's populated columns.

    Returns one row per loaded issue, read back from its table. `first_contact` is a manually entered
    timestamp that demonstrates the UTC conversion, and `filled` lists the issue's non-null columns.
    """
    tables = create_temp_issue_tables(spark)
    source = LandedPagesSource.in_folder(spark, data_dir)
    sync_issues(source, tables, replace(SYNC_SETTINGS, full=True))
    df = tables.stored()
    first_contact_column = column_names(source.fields()).get(
        FIRST_CONTACT_FIELD_ID, FIRST_CONTACT_FIELD_ID
    )
    return df.select(
        *(f"{ROUTE}.{name}" for name in ("project_key", "jira", "table_name")),
        update_time(df.schema, UPDATE_COLUMN).alias("updated"),
        get_string_field(df.schema, first_contact_column).alias("first_contact"),
        _list_populated_columns(df).alias("filled"),
    )


def issue_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync the stored type tables from the feed and return all their rows.

    Issues updated after their project's cursor replace all stored rows with the same key, across all
    tables. A project with no cursor gets a full load. All other rows are unchanged.
    """
    tables = seed_issue_tables(spark, data_dir)
    source = LandedFeedSource.in_folder(spark, data_dir)
    sync_issues(source, tables, SYNC_SETTINGS)
    return select_issue_states(tables.read(), source.fields()).selectExpr(
        "project_key",
        "jira",
        "type_name",
        "updated AS mise_a_jour",
        "summary AS intitule",
        "status",
        "n_histories",
    )


def issue_scheduled_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three scheduled syncs from empty tables, each reading the records landed before its run time.

    The first run is a full load and the others resume from the tables' cursors. Returns the final
    rows, which omit late-arriving updates that landed after the cursor had advanced past them.
    """
    tables = create_temp_issue_tables(spark)
    source = LandedFeedSource.in_folder(spark, data_dir)
    for run_at in EARLIER_RUN_DATES:
        sync_issues(source.landed_before(run_at), tables, SYNC_SETTINGS)
    sync_issues(source, tables, SYNC_SETTINGS)
    return select_issue_states(tables.read(), source.fields()).drop(
        "summary", "n_histories"
    )


def issue_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two keyed syncs into regular session catalog tables and summarize the tables after each run.

    The tables are seeded with the stored issues, and the first run reads records landed before June.
    Returns one row per run, project and type with rows before or after that run. Only changed tables
    are written.
    """

    def select_summary_columns(df: DataFrame) -> DataFrame:
        history_count = get_array_length(df.schema, "changelog", "histories").alias(
            "n_histories"
        )
        return df.select(
            *TYPE_KEY,
            "jira",
            history_count,
            update_time(df.schema, UPDATE_COLUMN).alias("updated"),
        )

    dataset = CatalogDataset(
        spark, f"issues_{uuid.uuid4().hex}", location=ScratchDir(spark, "catalog").path
    )
    tables = CatalogIssueTables(dataset)
    source = LandedFeedSource.in_folder(spark, data_dir)
    before_df = read_table(spark, data_dir, "stored_issues")
    run_summaries = []
    agg_exprs = (
        "count(*) AS n_rows",
        "count(DISTINCT jira) AS n_keys",
        "sum(n_histories) AS n_histories",
    )
    try:
        tables.restore(before_df, source.types(None))
        for run_no, run_source in enumerate(
            (source.landed_before(FIRST_CATALOG_RUN_DATE), source), start=1
        ):
            sync_issues(run_source, tables, SYNC_SETTINGS)
            by_type = tables.read(each=select_summary_columns).groupBy(*TYPE_KEY)
            after_df = materialize(
                by_type.agg(
                    *map(expr, agg_exprs), F.max("updated").alias("last_update")
                )
            )
            summary_df = (
                before_df.select(*TYPE_KEY).distinct().join(after_df, TYPE_KEY, "full")
            )
            run_summaries.append(
                summary_df.selectExpr(f"{run_no} AS run_no", "*").fillna(0)
            )
            before_df = after_df
    finally:
        spark.sql(f"DROP NAMESPACE {dataset.namespace} CASCADE")
    return union_by_name(run_summaries)


def issue_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the stored tables with no types excluded and compare each with its previous contents.

    Returns one row per project and type, with row counts before and after and the number of keys removed
    and added. An issue that changed type counts as removed from one table and added to another.
    """
    tables = seed_issue_tables(spark, data_dir)
    source = LandedFeedSource.in_folder(spark, data_dir)
    before_df = read_table(spark, data_dir, "stored_issues")
    sync_issues(source, tables, replace(SYNC_SETTINGS, full=True, exclude_types=()))
    issue_types = source.types(None).selectExpr("project_key", "name AS type_name")
    return issue_types.join(
        compare_tables(before_df, tables.read()), TYPE_KEY, "full"
    ).fillna(0)


def issue_repair_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair only the stored issues that differ from the feed, including source deletes, and return all rows."""
    tables = seed_issue_tables(spark, data_dir)
    source = LandedFeedSource.in_folder(spark, data_dir)
    repair_issues(source, tables, SYNC_SETTINGS)
    return select_issue_states(tables.read(), source.fields()).drop("n_histories")


def fanout_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the current issues to type tables and report counts, including issues that were not written.

    Returns one row per project and type. The `outcome` is written, empty, excluded or unlisted (the
    project does not define the type). Issues without a type are counted under an empty type name.
    """
    tables = create_temp_issue_tables(spark)
    source = LandedFeedSource.in_folder(spark, data_dir)
    counts_table = create_temp_dataset(spark).table("issues_per_type")
    sync_issues(
        source,
        tables,
        replace(SYNC_SETTINGS, full=True, exclude_fields=()),
        counts_table,
    )
    return summarize_fanout(
        counts_table.read(), source.types(None), tables.read(), EXCLUDED_TYPES
    )


def per_type_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each issue type with its own schema and report every column's data type and value count.

    Returns one row per project, table and column. A field that is a number in one issue type and a string
    in another gets a primitive type in each, whereas a shared schema would make it a variant.
    """
    tables = create_temp_issue_tables(spark)
    sync_issues(
        LandedFeedSource.in_folder(spark, data_dir),
        tables,
        replace(SYNC_SETTINGS, full=True, schema_per_type=True),
    )

    def profile_table(table_name: str) -> DataFrame:
        df = tables.read(lambda _, name: name == table_name)
        return count_values(
            df.drop("type_name"), by=["project_key", "table_name"]
        ).drop("ordinal")

    table_names = sorted({table_name for _, table_name in tables.names()})
    return union_by_name(
        [
            create_local_df(spark, [], _COLUMN_STATS_SCHEMA),
            *map(profile_table, table_names),
        ]
    )


def issue_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and export all projects' type tables to a warehouse dataset, verifying each write."""
    tables = create_temp_issue_tables(spark)
    source = LandedFeedSource.in_folder(spark, data_dir)
    sync_issues(source, tables, SYNC_SETTINGS)
    results = export_tables(tables, source.types(None), create_temp_dataset(spark))
    summary_rows = [
        (name.lower(), result.action, result.check.n_found)
        for name, result in results.items()
    ]
    return create_local_df(
        spark, summary_rows, "table_name string, action string, n_rows bigint"
    )


def delete_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete keys changed since the cursor from every stored table and count the deleted rows per table."""
    tables = seed_issue_tables(spark, data_dir)
    before_df = read_table(spark, data_dir, "stored_issues")
    maintenance.delete_keys(
        tables, maintenance.get_changed_keys(read_feed(spark, data_dir), tables.read())
    )
    counts_before, counts_after = (
        df.groupBy(*TYPE_KEY).count() for df in (before_df, tables.read())
    )
    return (
        counts_before.withColumnRenamed("count", "n_before")
        .join(counts_after.withColumnRenamed("count", "n_after"), TYPE_KEY, "left")
        .fillna(0, ["n_after"])
        .selectExpr(*TYPE_KEY, "n_before", "n_before - n_after AS n_deleted", "n_after")
    )


def family_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tables deduplicated by key and return the keys that had duplicates.

    The most recently updated row is kept for each key, with ties going to the row exported last. All
    rows with a null key are kept.
    """
    stored_issues, issue_types = read_tables(
        spark, data_dir, "stored_issues", "issue_types"
    )
    return maintenance.repair_duplicate_keys(
        stored_issues, issue_types, create_temp_issue_tables(spark)
    )
