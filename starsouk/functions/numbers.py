"""Exact numeric parsing, range checks and banding."""

from __future__ import annotations

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

NUMBER_TYPE = "decimal(18,6)"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_PATTERN = rf"\A\s*{_MANTISSA}\s*\z"
_SCIENTIFIC_PATTERN = rf"\A\s*{_MANTISSA}[eE][+-]?\d+\s*\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a decimal, rounded half up to six places; return null if it is invalid.

    A valid number has ASCII digits with an optional sign, decimal point and exponent.
    ``1,5``, ``NaN``, ``inf`` and magnitudes of 10^12 or more are invalid.
    """
    value = text.try_cast(NUMBER_TYPE)
    # Rounding 1e-99999999 as a decimal would first expand it to a hundred million digits.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-7
    return when(text.rlike(_PLAIN_PATTERN), value).when(
        text.rlike(_SCIENTIFIC_PATTERN), when(is_near_zero, 0).otherwise(value)
    )


def parse_integer(text: Column, default: int) -> Column:
    """Parse a string as a 32-bit integer, truncating any fraction; use ``default`` on failure."""
    return coalesce(parse_number(text).try_cast("int"), lit(default))


def fits_sql_type(value: Column, sql_type: str) -> Column:
    """Return whether a decimal, rounded half up, fits in ``int`` or ``decimal(p,s)``."""
    half = Decimal("0.5")
    if sql_type == "int":
        return (value > -(2**31) - half) & (value < 2**31 - half)
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type)
    if not match:
        raise ValueError(f"No range is known for type {sql_type}")
    precision, scale = map(int, match.groups())
    return F.abs(value) < (10**precision - half).scaleb(-scale)


def assign_band(value: Column, bands: Sequence[tuple[int, str]]) -> Column:
    """Label a value using ascending ``(lower bound, label)`` bands; null below the first bound."""
    return coalesce(*[when(value >= bound, label) for bound, label in reversed(bands)])
