"""Numeric parsing and null-preserving arithmetic. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName, as_column
from yieldloom.functions.text import strip

# A plain cast would also accept "NaN", "1d" and hexadecimal literals.
_NUMERAL_CHARACTERS = "0123456789.+-eE"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    if isinstance(value, str):
        return F.expr(f"IF(abs(`{value}`) < double('Infinity'), `{value}`, NULL)")
    return F.when(F.abs(value) < math.inf, value)


def to_number(text: ColumnOrName, decimal_comma: bool = True) -> Column:
    """Trim and parse a decimal string such as ``" 48,6"``; return null for invalid input."""
    cleaned = (
        F.replace(strip(text), F.lit(","), F.lit(".")) if decimal_comma else strip(text)
    )
    value = cleaned.try_cast("double")
    return F.when(
        (F.btrim(cleaned, F.lit(_NUMERAL_CHARACTERS)) == "")
        & (F.abs(value) < math.inf),
        value,
    )


def clip(value: ColumnOrName, low: float, high: float | None = None) -> Column:
    """Clip the value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    clipped = F.when(value < low, float(low))
    if high is not None:
        clipped = clipped.when(value > high, float(high))
    return clipped.otherwise(value)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def squared(value: ColumnOrName) -> Column:
    """Return the square of the value."""
    value = as_column(value)
    return value * value


def round_to_six_decimals(value: ColumnOrName) -> Column:
    """Round to six decimals to remove floating-point summation error before a threshold comparison."""
    return F.rint(as_column(value) * 1e6) / 1e6


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def format_decimals(value: ColumnOrName, decimals: int) -> Column:
    """Format a number as a string with exactly ``decimals`` decimal places, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.format_string(f"%.{decimals}f", F.bround(value, decimals))
    )
