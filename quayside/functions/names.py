"""Identifier helpers: accent removal, warehouse name sanitization and quoting."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    substring,
)

# Sanitized names are truncated to this many characters.
MAX_NAME_LENGTH = 128


def spark_identifier(name: str) -> str:
    """Quote `name` as a Spark identifier so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def spark_literal(text: str) -> str:
    """Quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(spark_identifier(name))


def sql_identifier(name: str) -> str:
    """Quote `name` as an ANSI SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def qualified_name(schema: Column, table: Column) -> Column:
    """Build `"schema"."table"`, quoting each part like `sql_identifier`."""
    schema, table = (replace(part, lit('"'), lit('""')) for part in (schema, table))
    return concat(lit('"'), schema, lit('"."'), table, lit('"'))


@cache
def _combining_character_pattern() -> str:
    """Return a regex matching characters with a non-zero canonical combining class."""
    return (
        "["
        + "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))
        + "]"
    )


def strip_accents(text: Column) -> Column:
    """Normalize to NFKD and drop combining characters: é becomes e and ² becomes 2; œ and ß are unchanged.

    Spark has no Unicode normalization, so this uses vectorized Arrow kernels.
    """
    combining_pattern = _combining_character_pattern()

    @arrow_udf("string")
    def strip_accents_udf(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), combining_pattern, ""
        )

    return strip_accents_udf(text)


def clean_name(text: Column) -> Column:
    """Sanitize a column or table name: "Mise à jour" becomes Mise_a_jour, "1er contact" becomes _1er_contact."""
    sanitized = regexp_replace(strip_accents(text), "[^A-Za-z0-9_]", "_")
    prefixed = regexp_replace(sanitized, "^(?![A-Za-z_])", "_")
    return substring(prefixed, 1, MAX_NAME_LENGTH)
