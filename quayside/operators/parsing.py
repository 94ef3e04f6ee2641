"""Strict parsing of potentially malformed JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions.names import spark_identifier
from quayside.operators.columns import with_columns_computed_once

_END_SENTINEL = "quayside_end_of_document"


def _append_sentinel_sql(text_sql: str) -> str:
    """Build SQL that inserts a sentinel field before the closing brace, or yields null if the text does not end in one."""
    trimmed = rf"if(endswith({text_sql}, '}}'), {text_sql}, trim(TRAILING ' \t\n\r' FROM {text_sql}))"
    # Slice by bytes to avoid counting characters.
    unclosed = f"string(substring(binary({trimmed}), 1, octet_length({trimmed}) - 1))"
    separator = f"if(contains({text_sql}, ':'), ',', '')"
    return f"""if(endswith({trimmed}, '}}'), concat({unclosed}, {separator}, '"{_END_SENTINEL}":null}}'), NULL)"""


def with_json_object(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Parse `input_column` into the variant `output_column`, which is null unless the text is exactly one JSON object.

    Truncated JSON, duplicate keys and trailing text all yield null. Spark's parser stops after the
    first value and ignores the rest, so a sentinel field is added at the end of the text and must
    be present in the parsed object. The sentinel is not removed, so access the variant by path.
    """
    parsed_df = with_columns_computed_once(
        df,
        _marked=expr(
            f"try_parse_json({_append_sentinel_sql(spark_identifier(input_column))})"
        ),
    )
    valid_object = expr(
        f"if(try_variant_get(_marked, '$.{_END_SENTINEL}') IS NULL, NULL, _marked)"
    )
    return with_columns_computed_once(parsed_df, **{output_column: valid_object}).drop(
        "_marked"
    )
