"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from quayside import queries
from tests.stated import run_comparisons_concurrently, collect_sql_references

SQL_REFERENCES = collect_sql_references(queries)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    return run_comparisons_concurrently(request, spark, data_dir, SQL_REFERENCES)


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
