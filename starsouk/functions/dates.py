"""Strict date parsing, integer date keys and month arithmetic."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofmonth, expr, when, year

ISO_DATE = "yyyy-M-d"

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "M": r"\d\d?",
    "d": r"\d\d?",
}


def _parse_as(column: str, date_format: str) -> Column:
    # Matching strings are rearranged into ISO order and cast. This is faster than Spark's pattern
    # parser and does not depend on the session's time zone or parser policy.
    separator = re.search(r"\W", date_format)[0]
    fields = date_format.split(separator)
    pattern = re.escape(separator).join(_FIELD_PATTERNS[field] for field in fields)
    first, first_two, last = (
        f"substring_index({column}, '{separator}', {n})" for n in (1, 2, -1)
    )
    parts = dict(
        zip(fields, (first, f"substring_index({first_two}, '{separator}', -1)", last))
    )
    month = (
        parts.get("M")
        or f"string(find_in_set(lower({parts['MMM']}), '{_MONTH_NAMES}'))"
    )
    reordered = f"concat({parts['yyyy']}, '-', {month}, '-', {parts['d']})"
    iso_expr = column if date_format == ISO_DATE else reordered
    return expr(
        rf"IF({column} RLIKE r'\A{pattern}\z', try_cast({iso_expr} AS date), NULL)"
    )


def parse_date(column: str, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a date using the first format that fully matches, without trimming or inference.

    A format is ``yyyy``, ``d`` and ``M`` or the English ``MMM``, in any order, with one separator.
    """
    return coalesce(*[_parse_as(column, date_format) for date_format in formats])


def date_format_number(column: str, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the format that :func:`parse_date` uses for the value."""
    return coalesce(
        *[
            when(_parse_as(column, date_format).isNotNull(), index)
            for index, date_format in enumerate(formats, start=1)
        ]
    )


def date_key(column: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(column) * 10000 + F.month(column) * 100 + dayofmonth(column)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
