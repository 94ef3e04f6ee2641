"""Exact comparison of values and tables across all data types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from quayside.functions.names import spark_identifier


def _supports_equality(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _supports_equality(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_supports_equality(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert maps to sorted entry arrays and variants to JSON strings so Spark can compare the value."""
    if _supports_equality(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(to_comparable(map_entries(value), ArrayType(entry_type)))
    fields = (
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*fields))


def _hash_inputs_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL hash arguments that distinguish any two values, ignoring map entry order.

    Each value is paired with a null flag because Spark's hash functions skip nulls, so
    [1, null] and [null, 1] would otherwise collide.
    """
    if isinstance(data_type, VariantType):
        content_sql = f"to_json({value_sql})"
    elif isinstance(data_type, ArrayType):
        content_sql = f"transform({value_sql}, element -> xxhash64({_hash_inputs_sql('element', data_type.elementType)}))"
    elif isinstance(data_type, MapType):
        entry_hash = f"xxhash64(entry.key, {_hash_inputs_sql('entry.value', data_type.valueType)})"
        content_sql = (
            f"sort_array(transform(map_entries({value_sql}), entry -> {entry_hash}))"
        )
    elif isinstance(data_type, StructType):
        content_sql = _field_hash_inputs_sql(f"{value_sql}.", data_type)
    else:
        content_sql = value_sql
    return f"{value_sql} IS NULL, {content_sql}"


def _field_hash_inputs_sql(prefix: str, schema: StructType) -> str:
    return ", ".join(
        _hash_inputs_sql(prefix + spark_identifier(field.name), field.dataType)
        for field in schema
    )


def row_hash(schema: StructType) -> Column:
    return expr(f"xxhash64({_field_hash_inputs_sql('', schema)})")


def fingerprint(schema: StructType) -> list[Column]:
    """Return the `n_rows` and `hash_sum` aggregates, a table checksum that is independent of row order."""
    return [
        count("*").alias("n_rows"),
        F.sum(row_hash(schema).cast("decimal(38,0)")).alias("hash_sum"),
    ]
