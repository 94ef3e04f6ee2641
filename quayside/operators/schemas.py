"""Schema drift detection, schema merging and lossless unions, with columns matched by name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from quayside.functions.json_values import array_length_at, string_at
from quayside.functions.names import spark_identifier, spark_literal
from quayside.functions.times import utc_text_sql

_MAX_DECIMAL_DIGITS = 38

# Maximum decimal precision that round-trips through a double without loss.
DOUBLE_DIGITS = 15

# Decimal precision required for each integer type, narrowest first.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def diff_column_names(
    target: Iterable[str], source: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Return the source-only and target-only column names, lowercased and sorted."""
    target_names = set(map(str.lower, target))
    source_names = set(map(str.lower, source))
    return sorted(source_names - target_names), sorted(target_names - source_names)


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Index fields by lowercase name, since warehouses match columns case-insensitively."""
    return {field.name.lower(): field for field in schema}


def rewrite_type(data_type: DataType, rule: Callable[[DataType], DataType]) -> DataType:
    """Apply `rule` bottom-up to `data_type` and its nested types, making them all nullable."""
    if isinstance(data_type, StructType):
        data_type = StructType(
            [StructField(f.name, rewrite_type(f.dataType, rule)) for f in data_type]
        )
    elif isinstance(data_type, ArrayType):
        data_type = ArrayType(rewrite_type(data_type.elementType, rule))
    elif isinstance(data_type, MapType):
        data_type = MapType(data_type.keyType, rewrite_type(data_type.valueType, rule))
    return rule(data_type)


def nullable(data_type: DataType) -> DataType:
    return rewrite_type(data_type, lambda dtype: dtype)


def type_sql(data_type: DataType) -> str:
    """Return the type as SQL DDL. Unlike `simpleString`, this quotes field names."""
    if isinstance(data_type, StructType):
        return f"struct< {', '.join(f'{spark_identifier(f.name)} {type_sql(f.dataType)}' for f in data_type)} >"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def _merge_numeric_types(left: NumericType, right: NumericType) -> DataType:
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    promoted_types = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in (left, right)
    ]
    decimal_types = [
        dtype for dtype in promoted_types if isinstance(dtype, DecimalType)
    ]
    if len(decimal_types) < 2:
        return (
            DoubleType()
            if all(dtype.precision <= DOUBLE_DIGITS for dtype in decimal_types)
            else VariantType()
        )
    scale = max(dtype.scale for dtype in decimal_types)
    precision = scale + max(dtype.precision - dtype.scale for dtype in decimal_types)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_DIGITS
        else VariantType()
    )


def merge_types(
    left: DataType, right: DataType, adopt: Callable[[DataType], DataType] = nullable
) -> DataType:
    """Return a common type that can represent the values of both `left` and `right`.

    Struct fields are matched by name, case-insensitively, and keep the left side's casing and order.
    NullType resolves to the other type, and numeric types are widened when that is lossless. Any other
    mismatch falls back to variant. `adopt` is applied to the types that only the right side provides.
    """
    if isinstance(left, StructType) and isinstance(right, StructType):
        right_fields = fields_by_name(right)
        field_pairs = [
            (field, right_fields.pop(field.name.lower(), field)) for field in left
        ]
        merged_fields = (
            StructField(lhs.name, merge_types(lhs.dataType, rhs.dataType, adopt))
            for lhs, rhs in field_pairs
        )
        return StructType(
            [
                *merged_fields,
                *(
                    StructField(field.name, adopt(field.dataType))
                    for field in right_fields.values()
                ),
            ]
        )
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(merge_types(left.elementType, right.elementType, adopt))
    if (
        isinstance(left, MapType)
        and isinstance(right, MapType)
        and left.keyType == right.keyType
    ):
        return MapType(
            left.keyType, merge_types(left.valueType, right.valueType, adopt)
        )
    if left == right or isinstance(right, NullType):
        return nullable(left)
    if isinstance(left, NullType):
        return adopt(right)
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return _merge_numeric_types(left, right)
    return VariantType()


def _to_variant_sql(expr: str, source_type: DataType) -> str:
    """Build SQL that converts `expr` to a variant matching its source JSON, with timestamps as UTC strings."""
    types_to_stringify = (NullType, TimestampNTZType)
    json_type = rewrite_type(
        source_type,
        lambda dtype: StringType() if isinstance(dtype, types_to_stringify) else dtype,
    )
    expr = convert_type_sql(expr, source_type, json_type)
    return (
        f"CAST({expr} AS variant)"
        if isinstance(json_type, AtomicType)
        else f"to_variant_object({expr})"
    )


def _convert_fields_sql(
    prefix: str, source_schema: StructType, target_schema: StructType
) -> list[str]:
    source_fields = fields_by_name(source_schema)
    exprs = []
    for field in target_schema:
        source_field = source_fields.get(field.name.lower())
        expr, source_type = (
            (prefix + spark_identifier(source_field.name), source_field.dataType)
            if source_field
            else ("NULL", NullType())
        )
        exprs.append(
            f"{convert_type_sql(expr, source_type, field.dataType)} AS {spark_identifier(field.name)}"
        )
    return exprs


def convert_type_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL that converts `expr` from `source_type` to `target_type`, matching struct fields by name at any depth.

    Issue tables have hundreds of nested fields. A SQL string sends the whole conversion to Spark in one call.
    """
    if nullable(source_type) == nullable(target_type):
        return expr
    if isinstance(target_type, VariantType):
        return _to_variant_sql(expr, source_type)
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return f"if({expr} IS NULL, NULL, struct({', '.join(_convert_fields_sql(f'{expr}.', source_type, target_type))}))"
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return f"transform({expr}, element -> {convert_type_sql('element', source_type.elementType, target_type.elementType)})"
    if isinstance(source_type, MapType) and isinstance(target_type, MapType):
        return f"transform_values({expr}, (name, member) -> {convert_type_sql('member', source_type.valueType, target_type.valueType)})"
    if isinstance(source_type, TimestampNTZType) and isinstance(
        target_type, StringType
    ):
        return utc_text_sql(expr)
    return f"CAST({expr} AS {type_sql(target_type)})"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, filling missing columns with null."""
    if nullable(df.schema) == nullable(schema):
        return df
    return df.selectExpr(*_convert_fields_sql("", df.schema, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, using their merged schema."""
    dfs = list(dfs)
    schema = reduce(merge_types, (df.schema for df in dfs))
    aligned_dfs = [conform_to_schema(df, schema) for df in dfs]
    # Spark analyses both sides of every union, so union pairwise to scale to hundreds of tables.
    while len(aligned_dfs) > 1:
        aligned_dfs = [
            reduce(lambda left, right: left.union(right), pair)
            for pair in batched(aligned_dfs, 2)
        ]
    return aligned_dfs[0]


def _resolve_field_path(
    schema: StructType, path: Sequence[str]
) -> tuple[str, DataType]:
    """Return the SQL expression and data type of the field at `path`."""
    segments, data_type = [], schema
    for depth, name in enumerate(path):
        if isinstance(data_type, VariantType):
            return (
                f"try_variant_get({'.'.join(segments)}, {spark_literal('.'.join(('$', *path[depth:])))})",
                data_type,
            )
        field = (
            fields_by_name(data_type).get(name.lower())
            if isinstance(data_type, StructType)
            else None
        )
        if field is None:
            return "NULL", NullType()
        segments.append(spark_identifier(field.name))
        data_type = field.dataType
    return ".".join(segments), data_type


def get_variant_field(schema: StructType, *path: str) -> Column:
    """Return the value at `path` as a variant, regardless of the types inferred for it and its parents.

    A single record with a conflicting type can turn a struct column into a variant, and a field absent
    from all records has no column. Use this with `functions.json_values` to handle both cases.
    """
    return F.expr(convert_type_sql(*_resolve_field_path(schema, path), VariantType()))


def get_string_field(schema: StructType, *path: str) -> Column:
    """Return the string at `path`, or null if there is none. See `get_variant_field`."""
    expr, data_type = _resolve_field_path(schema, path)
    return (
        F.expr(expr)
        if isinstance(data_type, StringType)
        else string_at(get_variant_field(schema, *path))
    )


def get_array_length(schema: StructType, *path: str) -> Column:
    """Return the length of the array at `path`, or null if there is none. See `get_variant_field`."""
    expr, data_type = _resolve_field_path(schema, path)
    return (
        array_size(F.expr(expr))
        if isinstance(data_type, ArrayType)
        else array_length_at(get_variant_field(schema, *path))
    )
