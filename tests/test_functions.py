"""Unit tests for column functions, covering edge cases and brute-force comparisons on random input."""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import parse_json

from quayside.functions import json_text, json_values, names, sizes, times
from quayside.functions.comparison import fingerprint
from quayside.functions.json_walk import list_text
from quayside.operators.parsing import with_json_object
from quayside.operators.shaping import normalize_payload
from quayside.session import create_local_df
from tests import brute_force
from tests.support import evaluate


def assert_maps(spark, function, cases: dict, value_type="string"):
    assert dict(zip(cases, evaluate(spark, function, list(cases), value_type))) == cases


def test_clean_name_returns_valid_identifiers(spark):
    cases = {
        "Mise à jour": "Mise_a_jour",
        "Date d'échéance": "Date_d_echeance",
        "1er contact": "_1er_contact",
        "Coût (€)": "Cout____",
        "Cœur": "C_ur",
        "m²": "m2",
        "🚧 x": "__x",
        "_kept": "_kept",
        "a" * 130: "a" * 128,
        "9" * 128: "_" + "9" * 127,
        "́": "_",
        "": "_",
        None: None,
    }
    assert_maps(spark, names.clean_name, cases)
    assert_maps(spark, names.clean_name, {name: name for name in cases.values()})


def test_strip_accents_matches_unicode_normalization(spark):
    characters = [
        chr(code_point)
        for code_point in range(1, 0x2FA20)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    printable = ["".join(filter(str.isprintable, text)) for text in texts]
    assert evaluate(spark, names.strip_accents, printable) == list(
        map(brute_force.plain, printable)
    )


def test_quoting_escapes_special_characters(spark):
    name = "a.`b` 'c' \\n \"d\""
    row = spark.sql(
        f"SELECT {names.spark_literal(name)} AS {names.spark_identifier(name)}"
    ).first()
    assert row.asDict() == {name: name}
    assert names.sql_identifier('say "hi"') == '"say ""hi"""'


def test_to_utc_text_converts_only_valid_offset_timestamps(spark):
    converted = {
        "2024-01-01T08:30:00.123+1100": "2023-12-31 21:30:00.123000",
        "2024-03-01T10:59:59.5+1100": "2024-02-29 23:59:59.500000",
        "2024-01-01T08:30:00.123+0200": "2024-01-01 06:30:00.123000",
        "2024-01-01T08:30:00.000001-03:30": "2024-01-01 12:00:00.000001",
        "2024-03-10T02:30:00.0Z": "2024-03-10 02:30:00.000000",
        "2000-02-29T00:00:00.0+18:00": "2000-02-28 06:00:00.000000",
    }
    unchanged = [
        "2024-01-01T08:30:00+1100",
        "2024-01-01T08:30:00.1234567+1100",
        "2024-02-30T08:30:00.123+1100",
        "1900-02-29T08:30:00.123+1100",
        "2024-01-01T24:00:00.0+1100",
        "2024-01-01T08:30:00.123+1801",
        "2024-01-01T08:30:00.123+1100 x",
        "2024-01-01T08:30:00.123+1100\n",
        "２024-01-01T08:30:00.123+1100",
        "",
        None,
    ]
    assert_maps(
        spark, times.to_utc_text, converted | {text: text for text in unchanged}
    )


def test_cursor_is_local_time_without_seconds(spark):
    cases = {datetime(2024, 1, 15, 13, 45, 59, 900_000): "2024/01/16 00:45", None: None}
    assert_maps(spark, times.cursor_text, cases, "timestamp_ntz")
    paris_cases = {
        datetime(2024, 7, 1, 10): "2024/07/01 12:00",
        datetime(2024, 3, 10, 2, 30): "2024/03/10 03:30",
    }
    assert_maps(
        spark,
        lambda timestamp: times.cursor_text(timestamp, "Europe/Paris"),
        paris_cases,
        "timestamp_ntz",
    )


def test_only_empty_object_fields_become_null(spark):
    changed = {
        '{"a":{}}': '{"a":null}',
        '{"a":{"b":{}}}': '{"a":{"b":null}}',
        '{"a":[{"b" : { }}]}': '{"a":[{"b":null}]}',
    }
    unchanged = [
        "{}",
        '{"a":[{}]}',
        '{"a":[]}',
        '{"a":{"b":null}}',
        '{"a":"{}"}',
        '{"a":":{}"}',
        '{"a":"\\":{}"}',
    ]
    assert_maps(
        spark,
        json_text.null_empty_objects,
        changed | {text: text for text in unchanged},
    )


def random_json(rng: random.Random, depth: int = 0):
    """Generate random JSON with keys and string values that resemble JSON syntax and timestamps."""
    ts = "2024-03-01T10:59:59.5+1100"
    texts = [
        ts,
        ts[:-4] + "11:00",
        f'"{ts}',
        f"{ts} ",
        "2024-02-30T10:59:59.5+1100",
        '":{}',
        "\\",
        "é",
        "",
    ]
    if depth and (depth > 4 or rng.random() < 0.5):
        return rng.choice([*texts, None, True, 7, 2.5, {}, []])
    if depth and rng.random() < 0.4:
        return [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {
        rng.choice(texts): random_json(rng, depth + 1) for _ in range(rng.randrange(5))
    }


@pytest.mark.parametrize(
    ("rewrite", "expected"),
    [
        (json_text.times_to_utc, brute_force.with_utc_times),
        (json_text.null_empty_objects, brute_force.with_null_members),
    ],
)
def test_json_text_rewrites_match_brute_force(spark, rewrite, expected):
    rng = random.Random(1)
    documents = [random_json(rng) for _ in range(2_000)]
    texts = [
        json.dumps(document, indent=rng.choice([None, 1]), ensure_ascii=False)
        for document in documents
    ]
    texts = [
        text.replace("+", "\\u002B") if rng.random() < 0.2 else text for text in texts
    ]
    assert list(map(json.loads, evaluate(spark, rewrite, texts))) == list(
        map(expected, documents)
    )


def test_json_text_rewrites_handle_large_payloads(spark):
    document = {
        "text": '\\"' * 300_000,
        "items": [{"at": "2024-03-01T10:59:59.5+1100", "by": {}}] * 30_000,
    }
    [text] = evaluate(spark, normalize_payload, [json.dumps(document)])
    assert json.loads(text) == {
        **document,
        "items": [{"at": "2024-02-29 23:59:59.500000", "by": None}] * 30_000,
    }


def test_list_text_flattens_arrays_to_strings(spark):
    cases = {
        '[["a"],["b","c"]]': "a, b, c",
        '[["a"],[],["b"]]': "a, , b",
        '["a",null]': "a, None",
        "[true,false]": "True, False",
        '[7,2.5,{"b": [1]}]': '7, 2.5, {"b":[1]}',
        "[]": "",
        "[" * 500 + '" deep "' + "]" * 500: " deep ",
        '["flat", "\\"], \\u00e9", ""]': 'flat, "], é, ',
        "[1e400]": "1e400",
        None: None,
    }
    assert_maps(spark, list_text, cases)


def test_parsing_accepts_only_a_single_strict_json_object(spark):
    # Synthetic inputs; the invalid ones are deliberately malformed.
    valid = ["{}", "{\n} \t", ' {"a": [1, {"b": null}]}\n', '{"é":"}"}']
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},1',
        '{"a":1,"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        "[{}]",
        "",
        None,
    ]
    invalid += [
        '{"a":1}}',
        '{"a":{"b":1}',
        '{"a":"x}',
        '{"a":1,}',
        '{"a":}',
        '{"a"}',
        "{,}",
        "[1]}",
        "}",
        "{}\u00a0",
    ]
    df = with_json_object(
        create_local_df(spark, [(text,) for text in valid + invalid], "text string"),
        "text",
        "value",
    )
    assert sorted(
        row.text for row in df.filter("value IS NOT NULL").select("text").collect()
    ) == sorted(valid)


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (json_values.string_at, {'"7"': "7"}),
        (json_values.integer_at, {"7": 7}),
        (json_values.number_at, {"7": 7.0, "2.5": 2.5}),
        (json_values.boolean_at, {"true": True}),
    ],
)
def test_json_accessors_return_null_on_type_mismatch(spark, read, expected):
    cases = {
        text: expected.get(text)
        for text in ('"7"', "7", "2.5", "true", "null", "[7]", '{"a":7}')
    }
    assert_maps(spark, lambda text: read(parse_json(text)), cases)


def test_chunk_count_rounds_up(spark):
    cases = {
        None: None,
        -1: None,
        0: None,
        1: 1,
        9_437_184: 1,
        9_437_185: 2,
        104_857_600: 12,
    }
    assert {size: sizes.chunk_count(size) for size in cases} == cases
    assert_maps(spark, sizes.piece_count_column, cases, "bigint")


def test_fingerprint_ignores_row_and_map_order_but_detects_value_changes(spark):
    def compute_fingerprint(*rows):
        df = create_local_df(
            spark,
            rows,
            "a int, b int, items array<decimal(3,2)>, attrs map<string,string>",
        )
        return df.agg(*fingerprint(df.schema)).first()

    one, attrs = Decimal(1), [("x", "1"), ("y", None)]
    row1 = (1, None, [one, None], attrs)
    row2 = (2, 2, [], [])
    assert compute_fingerprint(row1, row2) == compute_fingerprint(
        row2, (*row1[:3], attrs[::-1])
    )
    modified = [
        (None, 1, [one, None], attrs),
        (1, None, [None, one], attrs),
        (1, None, [one, None], attrs[:1]),
    ]
    assert (
        len(
            {compute_fingerprint(row, row2) for row in [row1, *modified]}
            | {compute_fingerprint(row1, (2, 2, None, []))}
        )
        == 5
    )
