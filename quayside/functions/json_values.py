"""Typed accessors for parsed JSON (Spark's VARIANT).

Accessors return null if a member is missing or has a different JSON type than requested. The type
is checked first because Spark's casts would coerce between the number 7 and the string "7".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    is_variant_null,
    isnotnull,
    lit,
    map_keys,
    octet_length,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
)

from quayside.functions.times import to_utc_ntz, parse_tracker_time

# Maps the first two letters of a Spark type name to the JSON scalar type.
_SCALAR_KINDS = "map('VO', 'null', 'BO', 'boolean', 'BI', 'number', 'DE', 'number', 'DO', 'number', 'ST', 'string')"

# Only objects can be cast to this type, and the cast copies none of their data.
_PLACEHOLDER_STRUCT = "struct<_absent boolean>"


def kind(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    scalar_kind = try_element_at(
        expr(_SCALAR_KINDS), substring(schema_of_variant(value), 1, 2)
    )
    return (
        when(is_object(value), "object")
        .when(isnotnull(array_length_at(value)), "array")
        .otherwise(scalar_kind)
    )


def value_at(value: Column, path: str) -> Column:
    return value if path == "$" else try_variant_get(value, path, "variant")


def _get_if_type(value: Column, path: str, sql_type: str) -> Column:
    return when(
        schema_of_variant(value_at(value, path)) == sql_type,
        try_variant_get(value, path, sql_type),
    )


def string_at(value: Column, path: str = "$") -> Column:
    return _get_if_type(value, path, "STRING")


def boolean_at(value: Column, path: str = "$") -> Column:
    return _get_if_type(value, path, "BOOLEAN")


def integer_at(value: Column, path: str = "$") -> Column:
    """Return the number at `path` if it is written without a fraction or exponent."""
    return _get_if_type(value, path, "BIGINT")


def number_at(value: Column, path: str = "$") -> Column:
    extracted = value_at(value, path)
    return when(kind(extracted) == "number", try_variant_get(extracted, "$", "double"))


def timestamp_at(value: Column, path: str = "$") -> Column:
    """Return the tracker timestamp at `path` in UTC, whether it is stored as a string or a timestamp."""
    return coalesce(
        to_utc_ntz(_get_if_type(value, path, "TIMESTAMP")),
        parse_tracker_time(string_at(value, path)),
    )


def elements_at(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "array<variant>")


def members_at(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "map<string,variant>")


def is_object(value: Column, path: str = "$") -> Column:
    return isnotnull(try_variant_get(value, path, _PLACEHOLDER_STRUCT))


def array_length_at(value: Column, path: str = "$") -> Column:
    """Return the length of the array at `path`."""
    return array_size(try_variant_get(value, path, f"array<{_PLACEHOLDER_STRUCT}>"))


def member_count(value: Column) -> Column:
    return array_size(
        map_keys(try_variant_get(value, "$", f"map<string,{_PLACEHOLDER_STRUCT}>"))
    )


def child_count(value: Column) -> Column:
    """Return the number of array elements or object members, or null for other types."""
    return coalesce(array_length_at(value), member_count(value))


def text_if_string(value: Column) -> Column:
    """Like `string_at`, but avoids traversing objects and arrays. Use when those are often large."""
    return when(kind(value) == "string", value.cast("string"))


def is_present(value: Column) -> Column:
    """Check whether the value is retained on load, i.e. is neither null nor an empty object."""
    return ~(is_variant_null(value) | member_count(value).eqNullSafe(0))


def present_kind(value: Column) -> Column:
    """Return the value's `kind` if it `is_present`, otherwise null."""
    return when(is_present(value), kind(value))


def is_non_empty(value: Column) -> Column:
    """Check that the value is not null, "", [] or {}."""
    size = coalesce(
        child_count(value), octet_length(try_variant_get(value, "$", "string")), lit(0)
    )
    return size > 0
