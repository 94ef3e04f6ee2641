"""Test helpers for comparing results and building small input DataFrames."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from quayside.session import create_local_df

FEED_COLUMNS = (
    "fetch_id bigint, project_key string, fetched_at timestamp_ntz, payload string"
)
PAGE_COLUMNS = "page_id bigint, scan_id bigint, project_key string, start_at int, fetched_at timestamp_ntz, body string"


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.items()))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_rows(df, expected_rows) -> None:
    """Assert that `df` contains exactly `expected_rows`, ignoring order."""
    actual = Counter(map(_normalize_value, df.collect()))
    expected = Counter(map(_normalize_value, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}; missing: {list(expected - actual)[:5]}"


def run_sql(data_dir: str, statement: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(statement)


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def evaluate(spark, function, values, value_type="string") -> list:
    """Apply a column function to `values` and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"n int, value {value_type}")
    return [
        result for _, result in sorted(df.select("n", function(df.value)).collect())
    ]


def record(
    key, type_name="Bug", updated="2024-06-01T10:00:00.000+1100", **fields
) -> dict:
    """Build a synthetic issue record."""
    fields = {"issuetype": {"name": type_name}, "updated": updated, **fields}
    return {
        "id": "1",
        "key": key,
        "fields": fields,
        "changelog": {"total": 0, "histories": []},
    }


def make_feed(spark, *payloads, project="T", first_id=1):
    """Build a feed DataFrame, serializing dict payloads to JSON and passing others through unchanged."""
    rows = [
        (
            fetch_id,
            project,
            datetime(2024, 6, 1),
            json.dumps(payload) if isinstance(payload, dict) else payload,
        )
        for fetch_id, payload in enumerate(payloads, start=first_id)
    ]
    return create_local_df(spark, rows, FEED_COLUMNS)


def make_lookup_tables(spark):
    """Build a field lookup with two colliding names, and an issue type lookup for projects T and U."""
    names = {
        "updated": "Mise à jour",
        "cf_1": "1er contact",
        "cf_2": "Notes",
        "cf_3": "Réf. ",
        "cf_4": "Réf/ ",
    }
    types = [
        (project, name, name == "Sub task")
        for project in "TU"
        for name in ("Bug", "Task", "Epic", "Sub task")
    ]
    return (
        create_local_df(spark, names.items(), "id string, name string"),
        create_local_df(
            spark, types, "project_key string, name string, subtask boolean"
        ),
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
