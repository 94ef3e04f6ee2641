"""Compute value sizes in bytes and the number of chunks needed to write a table."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
    VariantType,
)

from quayside.functions.names import column

# Keep each write chunk below the warehouse's 10 MB request limit.
CHUNK_BYTES = 9 * 1024 * 1024

# Bytes per value for fixed-width types. Unlisted types default to 8.
_TYPE_BYTE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    DecimalType: 16,
}


def _sum_element_bytes(values: Column, element_type: DataType) -> Column:
    return aggregate(
        values,
        expr("0L"),
        lambda total, value: total + value_bytes(value, element_type),
    )


def value_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size in bytes: 0 for null, the byte length for strings, a recursive sum for nested types."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, VariantType):
        size = octet_length(to_json(value))
    elif isinstance(data_type, ArrayType):
        size = _sum_element_bytes(value, data_type.elementType)
    elif isinstance(data_type, MapType):
        size = _sum_element_bytes(map_keys(value), data_type.keyType)
        size += _sum_element_bytes(map_values(value), data_type.valueType)
    elif isinstance(data_type, StructType):
        size = reduce(
            add, (value_bytes(value[field.name], field.dataType) for field in data_type)
        )
    else:
        size = when(value.isNotNull(), _TYPE_BYTE_WIDTHS.get(type(data_type), 8))
    return coalesce(size, expr("0L"))


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression for the total byte size of all columns in `schema`."""
    column_totals = (
        F.sum(value_bytes(column(field.name), field.dataType)) for field in schema
    )
    return coalesce(reduce(add, column_totals), lit(0))


def chunk_count(size_bytes: int | None, piece_bytes: int = CHUNK_BYTES) -> int | None:
    """Return the number of chunks needed for `size_bytes`, or None if the size is unknown (None or not positive)."""
    return (
        (size_bytes - 1) // piece_bytes + 1 if size_bytes and size_bytes > 0 else None
    )


def piece_count_column(size_bytes: Column, piece_bytes: int = CHUNK_BYTES) -> Column:
    """Compute `chunk_count` as a column expression."""
    return when(
        size_bytes > 0, call_function("div", size_bytes - 1, lit(piece_bytes)) + 1
    )
