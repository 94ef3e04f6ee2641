"""Checks on Spark physical plans that guard against query scalability regressions."""

from __future__ import annotations

import re

import pytest

from quayside import queries
from quayside.operators.cursor import high_water_marks
from quayside.operators.records import get_latest_versions
from quayside.queries.issue_records_sql import RENAME_AND_EXCLUDE_FIELDS_SQL
from quayside.sources import folder
from quayside.sources.folder import read_table
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = queries.get_query_registry()


@pytest.mark.parametrize(
    "name",
    [
        "catalog_discovery",
        "drop_columns_by_type",
        "decimal_to_float",
        "source_range_scan",
    ],
)
def test_projections_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    ["flatten_envelope", "null_empty_structs", "timestamps_to_utc", "sync_change_plan"],
)
def test_json_queries_run_in_jvm_and_parse_once(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert plan.count("parseJson") == 1


def test_large_feed_shuffles_only_duplicates(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(folder, "_SMALLEST_SPLIT_BYTES", 0)
    renamed_df = QUERIES["rename_and_exclude_fields"](spark, odd_dir)
    plan = get_executed_plan(renamed_df)
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)
    assert plan.count("Exchange hashpartitioning") == 1
    assert_matches_sql(renamed_df, odd_dir, RENAME_AND_EXCLUDE_FIELDS_SQL)


def test_get_latest_versions_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        get_latest_versions(read_table(spark, sample_dir, "issue_feed"))
    )
    assert (
        plan.count("Exchange"),
        plan.count("partial_max_by"),
        plan.count("Window"),
    ) == (1, 1, 0)


def test_high_water_mark_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(
        high_water_marks(read_table(spark, sample_dir, "stored_issues"), "Mise_a_jour")
    )
    assert "ReadSchema: struct<project_key:string,mise_a_jour:timestamp_ntz>" in plan
