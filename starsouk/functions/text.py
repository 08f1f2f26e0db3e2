"""Column functions for trimming, case normalization, recoding and validation of free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    try_element_at,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a local part, a host name without dots and a top-level domain.
EMAIL_PATTERN = r"\A[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[A-Za-z]{2,}\z"

_CASED = r"a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_UNCASED = f"([^{_CASED}])"
# A capital sigma is not word-final if only apostrophes, dots or marks precede the next letter.
_INNER_SIGMA = rf"Σ(?=[\p{{Mn}}\p{{Me}}\p{{Cf}}\p{{Lm}}\p{{Sk}}'‘’.:·]++[{_CASED}])"


def or_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_default(text: Column | str, default: str) -> Column:
    """Replace null and empty strings with ``default``. Whitespace-only strings are kept."""
    return coalesce(nullif(text, lit("")), lit(default))


def strip(text: Column | str) -> Column:
    """Trim all Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, preserving accents."""
    return lower(strip(text))


def title(text: Column | str) -> Column:
    """Convert text to title case: ``l'OASIS-3m`` becomes ``L'Oasis-3M``.

    Each run of cased letters is a word. ``initcap`` only starts a word after a space, so a
    temporary space is inserted after every uncased character.
    """
    spaced = regexp_replace(regexp_replace(text, _INNER_SIGMA, "σ"), _UNCASED, "$1 ")
    return regexp_replace(initcap(spaced), _UNCASED + " ", "$1")


def tidy(text: Column | str) -> Column:
    """Trim and title-case a name for display."""
    return title(strip(text))


def recode(
    text: Column | str, aliases_by_code: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map free text to a canonical code by alias, ignoring case and surrounding whitespace."""
    pairs = [
        (alias, code) for code, aliases in aliases_by_code.items() for alias in aliases
    ]
    code_map = create_map(*[lit(item) for pair in pairs for item in pair])
    return coalesce(try_element_at(code_map, fold(text)), lit(default))


def is_email(text: Column | str) -> Column:
    """Return whether the trimmed text is a well-formed email address; false for null."""
    return strip(or_blank(text)).rlike(EMAIL_PATTERN)


def parse_flag(text: Column) -> Column:
    """Parse a JSON or Python boolean literal, returning null for any other text."""
    return when(text.isin("true", "True"), True).when(
        text.isin("false", "False"), False
    )
