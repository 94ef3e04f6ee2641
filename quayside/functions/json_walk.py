"""Traversal of arbitrarily nested JSON, which Spark expressions cannot recurse into.

This is the library's only per-record Python code. It runs on Arrow batches of text that Spark has
already validated, and uses an explicit stack to avoid recursion on deeply nested input.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, from_json, when

from quayside.functions.json_text import is_list_of_strings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KINDS = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
}


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates as Spark does. They are valid JSON escapes but cannot be encoded as UTF-8."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _parse_number(digits: str) -> float | str:
    return number if math.isfinite(number := float(digits)) else digits


def _join_list_as_text(text: str) -> str:
    parts = []
    stack = [json.loads(text, parse_float=_parse_number)]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            stack.extend(reversed(value or [""]))
        elif isinstance(value, dict):
            parts.append(json.dumps(value, ensure_ascii=False, separators=(",", ":")))
        else:
            parts.append(str(value))
    return _replace_lone_surrogates(", ".join(parts))


def list_text(text: Column) -> Column:
    """Flatten a JSON array to a comma-separated string: `[["a"], [], [null, true]]` becomes `a, , None, True`.

    Flat string arrays are joined in the JVM and never sent to Python.
    """

    @arrow_udf("string")
    def join_lists(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else _join_list_as_text(text)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    is_flat = is_list_of_strings(text)
    strings = from_json(text, "array<string>")
    return when(is_flat, array_join(strings, ", ")).otherwise(
        join_lists(when(~is_flat, text))
    )


def _find_matching_strings(text: str, pattern: re.Pattern) -> list[tuple[str, str]]:
    matches, stack = [], [("", json.loads(text))]
    while stack:
        prefix, parent = stack.pop()
        for key, value in parent.items() if type(parent) is dict else enumerate(parent):
            if type(value) is str:
                if pattern.match(value):
                    matches.append(
                        (
                            _replace_lone_surrogates(f"{prefix}{key}"),
                            _replace_lone_surrogates(value),
                        )
                    )
            elif type(value) in (dict, list):
                stack.append((f"{prefix}{key}.", value))
    return matches


def find_strings_starting_with(text: Column, pattern: str) -> Column:
    """Return (path, text_value) for every string in a JSON object that starts with `pattern`.

    Paths are dot-separated keys and array indices, e.g. `changelog.histories.0.created`.
    """
    regex = re.compile(pattern)
    result_type = pa.list_(
        pa.struct([("path", pa.string()), ("text_value", pa.string())])
    )

    @arrow_udf("array<struct<path string, text_value string>>")
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _find_matching_strings(text, regex)
                for text in texts.to_pylist()
            ],
            result_type,
        )

    return find_matches(text)


def _iter_path_kinds(
    members: dict, timestamp_regex: re.Pattern
) -> Iterator[tuple[str, str]]:
    stack = list(members.items())
    while stack:
        path, value = stack.pop()
        if value is None or value == {}:
            continue
        kind = _KINDS[type(value)]
        if kind == "struct":
            stack += [(f"{path}.{name}", member) for name, member in value.items()]
        elif kind == "array":
            stack += [(f"{path}[]", element) for element in value]
        elif kind == "string" and timestamp_regex.fullmatch(value):
            kind = "timestamp"
        yield path, kind


def count_path_kinds(
    df: DataFrame, group_column: str, text: Column, timestamp_pattern: str
) -> DataFrame:
    """Return partial counts `n` of JSON values by (`group_column`, `path`, `kind`) for the caller to sum.

    Paths look like `issuelinks[].type.name`; nulls and empty objects are ignored. Each batch is
    aggregated map-side, so only the counts are shuffled.
    """
    timestamp_regex = re.compile(timestamp_pattern)
    arrow_schema = pa.schema(
        {
            "group": pa.string(),
            "path": pa.string(),
            "kind": pa.string(),
            "n": pa.int64(),
        }
    )

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, texts = (values.to_pylist() for values in batch.columns)
            counts = {group: Counter() for group in set(groups)}
            for group, document in zip(groups, texts):
                counts[group].update(
                    _iter_path_kinds(json.loads(document), timestamp_regex)
                )
            rows = [
                {
                    "group": group,
                    "path": _replace_lone_surrogates(path),
                    "kind": kind,
                    "n": n,
                }
                for group, group_counts in counts.items()
                for (path, kind), n in group_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    spark_schema = "group string, path string, kind string, n bigint"
    return (
        df.select(group_column, text.alias("text"))
        .mapInArrow(count_per_batch, spark_schema)
        .withColumnRenamed("group", group_column)
    )
