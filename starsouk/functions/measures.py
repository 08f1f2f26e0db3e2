"""Measures shared by marts and reports. Monetary amounts are summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(20,2)"


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 if there are none."""
    return or_zero(F.sum(column if where is None else when(where, col(column))))


def sum_money(column: str, where: Column | None = None) -> Column:
    """Return :func:`total` cast to the decimal type used for published revenue."""
    return total(column, where).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places."""
    percentage = try_divide(
        (numerator * 100).cast("decimal(19,0)"), denominator.cast("decimal(18,0)")
    )
    return F.round(percentage, 2).cast("decimal(5,2)")
