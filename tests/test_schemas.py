"""Tests for column transformations and for schema comparison, merging and inference."""

from __future__ import annotations

import json
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import DataType

from quayside.operators import columns, inference
from quayside.operators.inference import infer_schemas, roomy, to_storable_type
from quayside.operators.members import resolve_field_columns
from quayside.operators.schemas import merge_types, diff_column_names, union_by_name
from quayside.queries.issue_records import json_infer_load
from quayside.session import create_local_df
from tests.support import assert_rows, make_feed


@pytest.mark.parametrize(
    ("target", "source", "added", "removed"),
    [
        (["id", "name"], ["id", "name"], [], []),
        (["ID", "Name"], ["name", "id"], [], []),
        (["id"], ["id", "Zone", "area"], ["area", "zone"], []),
        (["id", "desk"], ["id"], [], ["desk"]),
        (["coût"], ["cout"], ["cout"], ["coût"]),
    ],
)
def test_schema_drift_compares_lowercased_column_names(target, source, added, removed):
    assert diff_column_names(target, source) == (added, removed)


def test_only_top_level_decimals_are_cast(spark):
    value = Decimal("16777217.00")
    df = create_local_df(
        spark, [(value, [value])], "`a.b` decimal(12,2), parts array<decimal(12,2)>"
    )
    assert_rows(columns.cast_decimals(df), [(16777216.0, [value])])
    assert_rows(columns.cast_decimals(df, "double"), [(16777217.0, [value])])
    assert columns.cast_decimals(df, None).dtypes == df.dtypes


def test_columns_are_dropped_by_type_not_by_name(spark):
    df = create_local_df(
        spark,
        [],
        "binary string, seal binary, items array<binary>, attrs map<string,int>",
    )
    assert columns.drop_columns_by_type(df).columns == ["binary", "items", "attrs"]
    assert columns.drop_columns_by_type(df, ["array", "map"]).columns == [
        "binary",
        "seal",
    ]


def resolve_column_names(spark, field_names: dict[str, str], fields: dict, exclude=()):
    lookup_df = create_local_df(spark, field_names.items(), "id string, name string")
    return resolve_field_columns(
        make_feed(spark, {"fields": fields}), lookup_df, exclude
    ).select("field_id", "column_name")


def test_renames_do_not_chain_and_exclusions_are_case_sensitive(spark):
    field_names = {"a": "b", "b": "c"}
    fields = {"a": 1, "b": 2, "Etat": 3}
    assert_rows(
        resolve_column_names(spark, field_names, fields),
        [("a", "b"), ("b", "c"), ("Etat", "Etat")],
    )
    assert_rows(
        resolve_column_names(
            spark, field_names, fields, exclude=["etat", "c", "unknown"]
        ),
        [("a", "b"), ("Etat", "Etat")],
    )


@pytest.mark.parametrize("order", list(permutations(["cf_1", "cf_2", "Zone"])))
def test_name_collision_keeps_last_field_even_if_unmapped_or_null(spark, order):
    field_names = {"cf_1": "Zone", "cf_2": "Zône"}
    assert_rows(
        resolve_column_names(spark, field_names, dict.fromkeys(order)),
        [(order[-1], "Zone")],
    )


@pytest.mark.parametrize(
    ("left", "right", "merged"),
    [
        ("int", "bigint", "bigint"),
        ("int", "double", "double"),
        ("bigint", "double", "variant"),
        ("double", "decimal(16,2)", "variant"),
        ("decimal(4,2)", "int", "decimal(12,2)"),
        ("decimal(38,0)", "decimal(38,10)", "variant"),
        ("void", "array<int>", "array<int>"),
        ("string", "struct<a:int>", "variant"),
        (
            "struct<A:int,b:void>",
            "struct<c:date,B:string,a:bigint>",
            "struct<A:bigint,b:string,c:date>",
        ),
        ("array<struct<a:int>>", "array<struct<a:string>>", "array<struct<a:variant>>"),
    ],
)
def test_merge_types_widens_to_common_type(spark, left, right, merged):
    assert (
        merge_types(DataType.fromDDL(left), DataType.fromDDL(right)).simpleString()
        == merged
    )


def test_union_by_name_aligns_nested_fields_without_data_loss(spark):
    old_df = spark.sql("""
        SELECT 1 AS ID, array(named_struct('Name', 'a', 'at', timestamp_ntz'2024-03-10 02:30:00')) AS items,
               map('k', named_struct('x', 1)) AS attrs, named_struct('n', 1) AS mixed
    """)
    new_df = spark.sql("""
        SELECT 'text' AS mixed, array(named_struct('at', 'soon', 'name', 'b'), NULL) AS Items, 2L AS id,
               map('k', named_struct('y', true)) AS attrs, 'new' AS `odd.name`
    """)
    union_df = union_by_name([old_df, new_df]).select(to_json(struct("*")))
    first, second = sorted(
        (json.loads(text) for (text,) in union_df.collect()), key=lambda row: row["ID"]
    )
    assert first == {
        "ID": 1,
        "items": [{"Name": "a", "at": "2024-03-10 02:30:00.000000"}],
        "attrs": {"k": {"x": 1}},
        "mixed": {"n": 1},
    }
    assert second == {
        "ID": 2,
        "items": [{"Name": "b", "at": "soon"}, None],
        "attrs": {"k": {"y": True}},
        "mixed": "text",
        "odd.name": "new",
    }


def test_infers_schema_from_all_records(spark):
    timestamp = "2024-03-10 02:30:00.000000"
    records = [
        *[
            {
                "n": 1,
                "at": timestamp,
                "note": timestamp,
                "mixed": 1,
                "never": None,
                "list": [],
            }
        ]
        * 50,
        {
            "n": 2.5,
            "note": "soon",
            "mixed": "1",
            "list": [{"at": timestamp}],
            "rare": {"a": 1, "A": 2},
            "bare": [{}],
        },
    ]
    df = create_local_df(
        spark, [(json.dumps(record),) for record in records], "text string"
    ).repartition(4)
    schema = roomy(infer_schemas(df, "text")[()])
    assert {
        field.name: to_storable_type(field.dataType).simpleString() for field in schema
    } == {
        "at": "timestamp_ntz",
        "bare": "array<variant>",
        "list": "array<struct<at:timestamp_ntz>>",
        "mixed": "variant",
        "n": "double",
        "never": "void",
        "note": "string",
        "rare": "variant",
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["7", "9007199254740993"], "bigint"),
        (["1.5", "9007199254740993"], "decimal(20,1)"),
        (["1e3", "9007199254740993"], "variant"),
        (["123456789012345678901234"], "decimal(24,0)"),
        (["0.12345678901234567891"], "decimal(20,20)"),
        (["1" * 50], "string"),
        (["[1.5]", "[9007199254740993]"], "array<decimal(21,1)>"),
        (['": 12345678901"', r'"a\": 12345678901"'], "string"),
    ],
)
def test_inferred_type_preserves_numeric_precision(spark, values, expected):
    df = create_local_df(
        spark, [(f'{{"n": {value}}}',) for value in values], "text string"
    )
    assert (
        roomy(infer_schemas(df, "text")[()]).simpleString() == f"struct<n:{expected}>"
    )


def test_assumes_high_precision_when_field_name_cannot_be_marked(spark):
    df = create_local_df(
        spark, [('{"a:": 9007199254740993}',), ('{"a:": 0.5}',)], "text string"
    )
    assert (
        roomy(infer_schemas(df, "text")[()])[0].dataType.simpleString()
        == "decimal(21,1)"
    )


def test_rejects_schema_exceeding_max_length(spark, monkeypatch):
    monkeypatch.setattr(inference, "MAX_SCHEMA_LENGTH", 100)
    with pytest.raises(Exception, match="keyed by data"):
        infer_schemas(
            spark.range(50).selectExpr("to_json(map(string(id), 1)) AS text"), "text"
        )


def test_float_in_integer_field_loads_as_null_even_if_whole(spark, tmp_path):
    durations = [900, 900.0, 1.5, 2**53 + 1]
    records = [
        {"key": "T-1", "fields": {"timetracking": {"timeSpentSeconds": seconds}}}
        for seconds in durations
    ]
    make_feed(spark, *records).coalesce(1).write.parquet(
        str(tmp_path / "issue_feed.parquet")
    )
    loaded_df = json_infer_load(spark, str(tmp_path))
    assert_rows(
        loaded_df.select("fetch_id", "seconds_spent"),
        [(1, 900), (2, None), (3, None), (4, 2**53 + 1)],
    )
