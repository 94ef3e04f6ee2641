"""Schema-agnostic regex transformations of JSON text at any nesting depth.

Each runs as a single linear scan in the JVM. The input must be valid JSON. Anything not rewritten,
including key order and number formatting, is preserved byte for byte. Possessive quantifiers
prevent backtracking and deep recursion on long records.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get_json_object,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from quayside.functions.times import TRACKER_OFFSET, parse_tracker_time, utc_text

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_EMPTY_VALUE = r"\s*+:\s*+\{\s*+\}"

# Matches up to the next key whose value is an empty object. String literals are consumed whole
# so their contents are never mistaken for JSON structure.
_UP_TO_EMPTY_MEMBER = (
    rf'\G((?:[^"]*+{_STRING}(?!{_EMPTY_VALUE}))*+[^"]*+{_STRING}){_EMPTY_VALUE}'
)

# Matches a string value containing only timestamp characters, literal or escaped.
_TIME_LIKE_VALUE = (
    r'"(?=[0-9\\])(?<!\\")((?:[-0-9T:.+Z]|\\u00[2-5]\p{XDigit}){22,32}+)"(?!\s*+:)'
)

# JSON allows letters, digits and underscores to be escaped, so a literal search could miss a key.
_ESCAPED_WORD_CHARACTER = r"\\u00(?:3[0-9]|[4-7])"

# Valid JSON never contains this control character unescaped, so it is safe to use as a delimiter.
_SPLIT_MARKER = "\x01"


def null_empty_objects(text: Column) -> Column:
    """Replace every `{}` member value with null. Parent objects and array elements are preserved."""
    return regexp_replace(text, _UP_TO_EMPTY_MEMBER, "$1:null")


def times_to_utc(text: Column, offset: str | None = TRACKER_OFFSET) -> Column:
    """Convert every tracker timestamp value with `offset` (any offset if None) to a UTC string."""

    def convert_segment(segment: Column, index: Column) -> Column:
        unescaped = get_json_object(concat(lit('"'), segment, lit('"')), "$")
        value = when(segment.contains("\\"), unescaped).otherwise(segment)
        return coalesce(
            when(index % 2 == 1, utc_text(parse_tracker_time(value, offset))), segment
        )

    # Split around each candidate timestamp so the candidates end up at odd indices.
    segments = split(
        regexp_replace(text, _TIME_LIKE_VALUE, f'"{_SPLIT_MARKER}$1{_SPLIT_MARKER}"'),
        _SPLIT_MARKER,
    )
    return array_join(transform(segments, convert_segment), "")


def may_contain_member(text: Column, name: str, value_pattern: str = "") -> Column:
    """Prefilter for a member `name`, at any depth, whose value starts with `value_pattern`.

    False positives are possible, but false negatives are not. This is several times cheaper than parsing.
    """
    if not re.fullmatch(r"\w+", name, re.ASCII):
        return lit(True)
    return text.rlike(rf'"{name}"\s*+:\s*+{value_pattern}') | text.rlike(
        _ESCAPED_WORD_CHARACTER
    )


def is_list_of_strings(text: Column) -> Column:
    return text.rlike(rf"\A\s*+\[(?:[\s,]*+{_STRING})*+\s*+\]")


def outline(text: Column) -> Column:
    """Strip string literals and whitespace: `{"a": {}, "b": null}` becomes `{:{},:null}`."""
    return regexp_replace(text, rf"{_STRING}|\s++", "")


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the occurrences of `substring` in `text`."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("int")
