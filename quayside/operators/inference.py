"""Schema inference for nested JSON objects that have no declared schema.

Spark's JSON inference cannot distinguish timestamps from other strings, or numbers that fit in a
double from those that would lose precision. Fields holding timestamps or long numbers are therefore
tagged with a suffix before a single parse. Spark infers the tagged and untagged fields separately,
and each pair is then resolved to one type.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    length,
    parse_json,
    raise_error,
    regexp_replace,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from quayside.functions.times import UTC_TEXT_PATTERN
from quayside.operators.schemas import (
    DOUBLE_DIGITS,
    fields_by_name,
    merge_types,
    rewrite_type,
)
from quayside.session import collect_metadata

# Objects with dynamic keys produce unbounded schemas, so inference fails above this many characters.
MAX_SCHEMA_LENGTH = 1_000_000

_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|OBJECT<")
_TWIN = " (set apart by quayside)"

# A quote after one of these characters may be escaped or open a string, so names ending in one are not tagged.
_AMBIGUOUS_END = r"[\\{\[,:\s]"

# A "short" number has at most this many integer digits, and its total digits fit within double precision.
_SHORT_DIGITS = 9
_LONG_NUMBER = rf"-?+(?:\d{{{_SHORT_DIGITS + 1}}}|[\d.]{{{DOUBLE_DIGITS + 2}}}|[\d.]++[eE][-+]?+\d{{3}})"

# Number of integer digits Spark reserves when merging integer and decimal types.
_INTEGER_DIGITS = 20


def _suffix_ambiguous_members(text: Column, time_pattern: str) -> Column:
    quoted_time = f'"{time_pattern}"'
    value_pattern = rf"{quoted_time}|\[\s*+{quoted_time}(?:\s*+,\s*+{quoted_time})*+\s*+\]|{_LONG_NUMBER}"
    return regexp_replace(
        text, rf'"(?=\s*+:\s*+(?:{value_pattern}))(?<!{_AMBIGUOUS_END}")', f'{_TWIN}"'
    )


def _parse_schema(text: str | None) -> StructType:
    """Parse the output of `schema_of_variant_agg`, returning an empty struct if there were no rows."""
    if text in (None, "VOID"):
        return StructType()
    return DataType.fromDDL(
        _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", text)
    )


@dataclass(frozen=True)
class _TypeResolver:
    time_type: DataType
    keep_integers: bool

    def of(self, seen: DataType, is_short: bool = False) -> DataType:
        """Resolve Spark's inferred type `seen` to a column type. `is_short` means all its numbers are short."""
        if isinstance(seen, StructType):
            field_types = {field.name: field.dataType for field in seen}
            names = sorted({name.removesuffix(_TWIN) for name in field_types})
            return StructType(
                [
                    StructField(name, self._of_member(name, field_types))
                    for name in names
                ]
            )
        if isinstance(seen, ArrayType):
            return ArrayType(self.of(seen.elementType))
        if isinstance(seen, DecimalType):
            if self.keep_integers and seen.precision - seen.scale == _INTEGER_DIGITS:
                return VariantType()
            if is_short:
                fits_double = _SHORT_DIGITS + seen.scale <= DOUBLE_DIGITS
                return (
                    DecimalType(_SHORT_DIGITS + seen.scale, seen.scale)
                    if fits_double
                    else DoubleType()
                )
        if isinstance(seen, DoubleType) and not is_short:
            return VariantType()
        return IntegerType() if isinstance(seen, LongType) and is_short else seen

    def _of_member(self, name: str, field_types: dict[str, DataType]) -> DataType:
        untagged = self.of(
            field_types.get(name, NullType()),
            is_short=not re.search(rf"{_AMBIGUOUS_END}\Z", name),
        )
        if (tagged := field_types.get(name + _TWIN)) is None:
            return untagged
        temporal = rewrite_type(
            tagged,
            lambda dtype: self.time_type if isinstance(dtype, StringType) else dtype,
        )
        if temporal != tagged:
            return (
                temporal
                if merge_types(untagged, temporal) == temporal
                else merge_types(untagged, tagged)
            )
        if isinstance(tagged, DoubleType) and isinstance(untagged, NullType):
            # Even a variant would round a number with more than 38 digits.
            return VariantType() if self.keep_integers else StringType()
        merged = merge_types(untagged, self.of(tagged))
        has_integers = any(
            isinstance(dtype, IntegralType) for dtype in (untagged, tagged)
        )
        return (
            VariantType()
            if self.keep_integers and has_integers and merged != LongType()
            else merged
        )


def _collect_case_sensitive(schemas_df: DataFrame) -> list[Row]:
    """Collect in a separate case-sensitive session, so Spark does not merge {"a": 1} with {"A": 1}."""
    spark = schemas_df.sparkSession
    view = f"schemas_{uuid.uuid4().hex}"
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    schemas_df.createGlobalTempView(view)
    try:
        return collect_metadata(
            session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"),
            "schemas",
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def infer_schemas(
    df: DataFrame,
    text: str,
    by: Sequence[str] = (),
    time_pattern: str = UTC_TEXT_PATTERN,
    time_type: DataType = TimestampNTZType(),
    keep_integers: bool = False,
) -> dict[tuple, StructType]:
    """Infer the schema of the JSON objects in column `text` for each group of the `by` columns.

    All records are scanned, so rare fields are included, and field names are preserved exactly. Fields
    whose strings all match `time_pattern` get `time_type`, and all-null fields get the null type.
    Numbers get the narrowest lossless type; see `roomy`. Other mixed types become variants. With
    `keep_integers`, so do mixed integer and fractional values, keeping 900 distinct from 900.0.
    """
    schema = schema_of_variant_agg(
        parse_json(_suffix_ambiguous_members(col(text), time_pattern))
    )
    size_error = raise_error(
        f"A schema has over {MAX_SCHEMA_LENGTH:,} characters. Are some objects keyed by data?"
    )
    checked_schema = when(length(schema) > MAX_SCHEMA_LENGTH, size_error).otherwise(
        schema
    )
    schemas_df = df.groupBy(*by).agg(checked_schema.alias("seen"))
    resolver = _TypeResolver(time_type, keep_integers)
    return {
        tuple(group): resolver.of(_parse_schema(ddl))
        for *group, ddl in _collect_case_sensitive(schemas_df)
    }


def roomy(data_type: DataType) -> DataType:
    """Widen an inferred type for a new column: int to bigint, and low-precision decimal to double."""

    def widen(dtype: DataType) -> DataType:
        if isinstance(dtype, DecimalType) and dtype.precision <= DOUBLE_DIGITS:
            return DoubleType()
        return LongType() if isinstance(dtype, IntegerType) else dtype

    return rewrite_type(data_type, widen)


def to_storable_type(data_type: DataType) -> DataType:
    """Use variants for structs that tables cannot store: those with no fields or names differing only by case."""

    def replace_unsupported_struct(dtype: DataType) -> DataType:
        is_unsupported = isinstance(dtype, StructType) and not 0 < len(dtype) == len(
            fields_by_name(dtype)
        )
        return VariantType() if is_unsupported else dtype

    return rewrite_type(data_type, replace_unsupported_struct)
