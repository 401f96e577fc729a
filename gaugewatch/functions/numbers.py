"""Numeric validation, parsing and arithmetic helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurement cells accept Java double literal syntax, with optional surrounding whitespace.
_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_NUMERIC_CELL = (
    rf"\A\s*+[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?|NaN|Infinity)\s*+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinite values, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def parse_cell(text: Column) -> Column:
    """Parse a cell as a double, or return null. Stricter than a cast, which also accepts ``nan`` and ``inf``."""
    return F.when(text.rlike(_NUMERIC_CELL), text.try_cast("double"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, exact over the full ``bigint`` range."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null and NaN map to ``high``."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))
