"""Test column expressions against handwritten cases and their Python equivalents."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, struct

from starsouk.cleaning.customers import GENDER_ALIASES
from starsouk.cleaning.orders import DATE_FORMATS, normalize_status
from starsouk.cleaning.products import PRICE_BANDS
from starsouk.functions import dates, measures, numbers, text

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, sql_type="string"):
    df = spark.range(1).select(
        explode(lit(list(values)).cast(f"array<{sql_type}>")).alias("x")
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_cases(spark, expression, cases, sql_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, sql_type)))
        == cases
    )


def test_title_capitalizes_after_uncased_characters(spark):
    cases = {
        "H&M MA": "H&M Ma",
        "l'oasis": "L'Oasis",
        "3m co": "3M Co",
        "ÉPICES": "Épices",
        "m'ZAK-sur-é": "M'Zak-Sur-É",
        "fe\u0300s": "Fe\u0300S",
        "two  spaces\tand $1": "Two  Spaces\tAnd $1",
        "": "",
        None: None,
    }
    assert_cases(spark, text.title("x"), cases)


@hypothesis_settings
@given(st.lists(st.text("aZéÈçßİΣωж7 '-\t\n\xa0\u2003\u0301ز\U0001f381"), min_size=100))
def test_trimming_and_casing_match_python(spark, values):
    assert evaluate_expression(spark, text.tidy("x"), values) == [
        value.strip().title() for value in values
    ]
    assert evaluate_expression(spark, text.fold("x"), values) == [
        value.strip().lower() for value in values
    ]


def test_code_lookup_ignores_case_and_padding_but_not_accents(spark):
    statuses = {" OK ": "livree", "KO": "annulee", "livrée": "inconnu", None: "inconnu"}
    assert_cases(spark, normalize_status("x"), statuses)
    genders = {"H": "M", "\xa02": "F", "x": "?", "": "?"}
    assert_cases(spark, text.recode("x", GENDER_ALIASES, "?"), genders)


def test_email_requires_exactly_one_dot_in_domain(spark):
    # The addresses are synthetic.
    valid = ["a.b+c@shop.example", " é@shop.example\n", "A@SHOP.EXAMPLE"]
    invalid = [
        "a@shop.co.example",
        "a@shop",
        "a@shop.e",
        "e\u0301@shop.example",
        "",
        None,
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert_cases(spark, text.is_email("x"), cases)


def test_parse_flag_accepts_only_exact_boolean_literals(spark):
    cases = {"true": True, "False": False, "TRUE": None, "1": None, "oui": None}
    assert_cases(spark, text.parse_flag(col("x")), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_returns_decimal_or_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "2.5": "2.5",
        "\t+3 ": "3",
        ".5": "0.5",
        "5.": "5",
        "1E2": "100",
        "-1.5e-1": "-0.15",
        "0.0000005": "0.000001",
        "5e-7": "0.000001",
        "1e-99999999": "0",
        "0e999": "0",
        "0" * 50 + "7": "7",
        "999999999999.9999994": "999999999999.999999",
    }
    invalid = [
        "1,5",
        "NaN",
        "inf",
        "3d",
        "",
        ".",
        "\xa03",
        "٣",
        "1e12",
        "1e99999999999",
        None,
    ]
    cases = {**{k: Decimal(v) for k, v in valid.items()}, **dict.fromkeys(invalid)}
    assert_cases(spark, numbers.parse_number(col("x")), cases)


def test_parse_integer_truncates_or_returns_default(spark):
    cases = {
        "01974": 1974,
        "27465.9": 27465,
        "-1.9": -1,
        "12 400": 0,
        "2147483648": 0,
        None: 0,
    }
    assert_cases(spark, numbers.parse_integer(col("x"), 0), cases)


def test_sql_type_range_is_checked_after_rounding(spark):
    value = numbers.parse_number(col("x"))
    assert_cases(
        spark,
        numbers.fits_sql_type(value, "int"),
        {"2147483647.49": True, "2147483647.5": False},
    )
    cases = {"99999999.994": True, "99999999.995": False, "-99999999.995": False}
    assert_cases(spark, numbers.fits_sql_type(value, "decimal(10,2)"), cases)


def test_bands_include_their_lower_bound(spark):
    cases = {-1: None, 99: "< 100 MAD", 100: "100-500 MAD", 5000: "> 5000 MAD"}
    assert_cases(spark, numbers.assign_band(col("x"), PRICE_BANDS), cases, "int")


def test_percentages_round_half_up(spark):
    cases = {0: None, 3: Decimal("33.33"), 32: Decimal("3.13"), 10**12: Decimal(0)}
    assert_cases(spark, measures.percent(lit(1), col("x")), cases, "bigint")


def test_date_parsing_is_strict(spark):
    valid = ["2024-11-15", "15/11/2024", "15-11-2024", "2024/11/15"]
    valid += ["Nov 15 2024", "nOV 15 2024"]
    invalid = [
        *(
            "31/02/2024",
            "11/15/2024",
            "15/11/24",
            "2024-11-15 10:00:00",
            "2024-11-15\n",
        ),
        *(
            " 2024-11-15",
            "Nov  15 2024",
            "November 15 2024",
            "Fév 03 2024",
            "anf 15 2024",
        ),
        *("2024-11/15", "0000-01-01", "1900-02-29", "٢٠٢٤-11-15", "", None),
    ]
    cases = {**dict.fromkeys(valid, date(2024, 11, 15)), **dict.fromkeys(invalid)}
    assert_cases(spark, dates.parse_date("x", DATE_FORMATS), cases)


@hypothesis_settings
@given(st.lists(st.dates(min_value=date(1000, 1, 1)), min_size=30))
def test_every_date_format_round_trips(spark, days):
    patterns = ["%Y-%m-%d", "%-d/%-m/%Y", "%b %d %Y", "%d-%m-%Y", "%Y/%-m/%-d"]
    date_strings = [day.strftime(pattern) for day in days for pattern in patterns]
    parsed = struct(
        dates.date_key(dates.parse_date("x", DATE_FORMATS)),
        dates.date_format_number("x", DATE_FORMATS),
    )
    expected = [
        (int(f"{day:%Y%m%d}"), format_no) for day in days for format_no in range(1, 6)
    ]
    assert evaluate_expression(spark, parsed, date_strings) == expected
