"""Measure the precision lost when a decimal is stored as a 32-bit float."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, when

# Errors are measured in units of 10^-12. A float has 24 significant bits and 5^12 has 28, so a
# float times 10^12 is exactly representable as a double.
ERROR_DIGITS = 12


def _to_exact_decimal(value: Column) -> Column:
    """Convert a non-negative, integer-valued float to a decimal. A plain cast would keep only 17 digits."""

    def cast_scaled(factor: int) -> Column:
        return (value / float(factor)).cast("bigint").cast("decimal(19,0)") * lit(
            Decimal(factor)
        )

    return (
        when(value < 2.0**63, value.cast("bigint"))
        .when(value < 2.0**103, cast_scaled(2**40))
        .otherwise(cast_scaled(2**80))
    )


def float_error(value: Column) -> Column:
    """Return the signed change in magnitude when a decimal is cast to float, in units of 10^-ERROR_DIGITS.

    Integer and fractional parts are subtracted separately, so the result is exact for up to
    ERROR_DIGITS decimal places and has double precision beyond that.
    """
    scale_factor = 10**ERROR_DIGITS
    magnitude = F.abs(value)
    float_magnitude = magnitude.cast("float").cast("double")
    fraction = float_magnitude % 1
    integer_error = (
        _to_exact_decimal(float_magnitude - fraction) - floor(magnitude)
    ).cast("double") * scale_factor
    return integer_error + (
        fraction * scale_factor - (magnitude % 1 * scale_factor).cast("double")
    )


def loses_precision(error: Column, scale: int) -> Column:
    """Check whether a float with this `float_error`, rounded half up to `scale` places, differs from the original."""
    tolerance = 0.5 * 10.0 ** (ERROR_DIGITS - scale)
    return (error >= tolerance) | (error < -tolerance)
