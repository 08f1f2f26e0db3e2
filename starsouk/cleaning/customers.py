"""Customer cleaning rules. Customers are keyed by email; invalid values never drop a row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from starsouk.cleaning.cities import Gazetteer
from starsouk.functions.dates import parse_date
from starsouk.functions.text import (
    fold,
    is_email,
    or_blank,
    or_default,
    recode,
    strip,
    tidy,
)
from starsouk.operators.frames import aggregate_counters, union_all
from starsouk.operators.ranking import first_per_key
from starsouk.operators.skew import with_group_totals
from starsouk.schema import CUSTOMER_CHANGES, DEFAULT_SEGMENT, UNKNOWN
from starsouk.settings import DEFAULTS, Settings

# Maps each gender code to its accepted raw values.
GENDER_ALIASES = {
    "M": ("h", "m", "1", "homme", "male"),
    "F": ("f", "0", "2", "fe", "femme", "female"),
}

DAYS_PER_YEAR = 365.25
MAX_AGE = 120


def validate_fields(
    raw_df: DataFrame, run_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize gender, parse dates, derive ``age`` and validate the email of every row.

    A birth date after the run date or over 120 years before it is set to null and flagged in
    ``birth_implausible``. ``age`` is rounded to the nearest year rather than truncated.
    ``email_norm`` is the normalized email used to match customers.
    """
    parsed_df = raw_df.fillna(
        "", ["id_client", "email", "canal_acquisition"]
    ).withColumns(
        {
            "sexe": recode("sexe", GENDER_ALIASES, UNKNOWN),
            "date_naissance": parse_date("date_naissance", settings.customer_dates),
            "date_inscription": parse_date("date_inscription", settings.customer_dates),
            "email_valide": is_email("email"),
            "email_norm": fold("email"),
        }
    )
    age_in_days = datediff(lit(run_date), "date_naissance")
    is_plausible = age_in_days.between(0, MAX_AGE * DAYS_PER_YEAR)
    return parsed_df.withColumns(
        {
            "date_naissance": when(is_plausible, col("date_naissance")),
            "birth_implausible": is_plausible.eqNullSafe(False),
            "age": when(is_plausible, F.round(age_in_days / DAYS_PER_YEAR).cast("int")),
        }
    )


def latest_signup_ordering() -> list[Column]:
    """Return the sort order used to deduplicate and load validated customer rows."""
    return [desc_nulls_last("date_inscription"), col("line_no")]


def deduplicate_by_email(validated_df: DataFrame) -> DataFrame:
    """Keep the latest sign-up per email, including malformed ones. Blank emails share one key."""
    return first_per_key(validated_df, ["email_norm"], latest_signup_ordering()).drop(
        "email_norm"
    )


def with_survivor_columns(validated_df: DataFrame) -> DataFrame:
    """Annotate each row with the surviving record and the row count of its email group."""
    precedence = struct(
        isnull("date_inscription"),
        -unix_date("date_inscription"),
        "line_no",
        "id_client",
    )
    aggregations = {"survivor": F.min(precedence), "group_size": count("*")}
    return (
        with_group_totals(validated_df, "email_norm", aggregations, row_id="line_no")
        .withColumns(
            {
                "kept": col("line_no") == col("survivor.line_no"),
                "survivor_line_no": col("survivor.line_no"),
                "survivor_id_client": col("survivor.id_client"),
            }
        )
        .drop("survivor")
    )


def standardize_customers(validated_df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Normalize names, look up city and region, and fill missing segments with the default."""
    segment = strip("segment") if "segment" in validated_df.columns else lit("")
    name_columns = {
        name: coalesce(tidy(name), lit(UNKNOWN)) for name in ("nom", "prenom")
    }
    named_df = validated_df.withColumns(name_columns).withColumn(
        "nom_complet", concat_ws(" ", "prenom", "nom")
    )
    segmented_df = named_df.withColumn("segment", or_default(segment, DEFAULT_SEGMENT))
    return gazetteer.locate(segmented_df, "ville")


def clean_customers(
    raw_df: DataFrame,
    gazetteer: Gazetteer,
    run_date: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one validated and standardized row per email."""
    return standardize_customers(
        deduplicate_by_email(validate_fields(raw_df, run_date, settings)), gazetteer
    )


def update_rejection_reason(run_date: date) -> Column:
    """Return the reason a change record cannot be merged into the history, or null if valid."""
    return (
        when(or_blank("id_client") == "", "missing_id")
        .when(isnull("change_date"), "missing_date")
        .when(col("change_date") <= lit(run_date), "before_extract")
    )


def clean_updates(
    updates_df: DataFrame,
    gazetteer: Gazetteer,
    run_date: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean change records like the ``run_date`` extract, which supersedes earlier changes.

    Records with an :func:`update_rejection_reason` are filtered out.
    """
    validated_df = validate_fields(
        updates_df.filter(update_rejection_reason(run_date).isNull()),
        run_date,
        settings,
    )
    return standardize_customers(validated_df, gazetteer).select(
        *CUSTOMER_CHANGES.columns
    )


def customer_audit(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Count the rows removed or flagged per rule, given the raw extract and its cleaned rows."""
    is_kept = col("is_kept")
    combined_df = union_all(
        [
            raw_df.selectExpr("false AS is_kept"),
            cleaned_df.selectExpr(
                "true AS is_kept", "birth_implausible", "email_valide"
            ),
        ]
    )
    counters = {
        "rows_in": count_if(~is_kept),
        "duplicates": count_if(~is_kept) - count_if(is_kept),
        "implausible_birth_dates": count_if("birth_implausible"),
        "invalid_emails": count_if(~col("email_valide")),
        "rows_out": count_if(is_kept),
    }
    return aggregate_counters(combined_df, counters, "rule", "n_rows")
