"""Profile how each distinct raw value is cleaned, to help maintain date formats and alias lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.orders import DATE_FORMATS, normalize_status, return_flag
from starsouk.functions.dates import date_format_number, parse_date
from starsouk.functions.text import fold, or_blank
from starsouk.operators.frames import union_all, value_counts
from starsouk.operators.fuzzy import edit_distance_join
from starsouk.operators.ranking import first_per_key
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(or_blank(column).alias("raw_value")).agg(
        count("*").alias("n_rows")
    )


def profile_date_values(raw_orders_df: DataFrame) -> DataFrame:
    """Return each raw value in the two date columns with its matching format and parsed date."""
    date_columns = ["date_commande", "date_livraison"]
    return value_counts(raw_orders_df.fillna("", date_columns), date_columns).select(
        "column_name",
        "raw_value",
        date_format_number("raw_value", DATE_FORMATS).alias("format_no"),
        parse_date("raw_value", DATE_FORMATS).alias("parsed_date"),
        "n_rows",
    )


def profile_status_values(raw_orders_df: DataFrame) -> DataFrame:
    """Return each raw status with its canonical value."""
    return (
        _count_raw_values(raw_orders_df, "statut")
        .withColumn("statut", normalize_status("raw_value"))
        .select(
            "raw_value", "statut", return_flag("statut").alias("a_retour"), "n_rows"
        )
    )


def profile_city_values(
    raw_orders_df: DataFrame, raw_customers_df: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Return each raw city in orders and customers with its harmonized name and match outcome."""
    city_counts_df = union_all(
        [
            _count_raw_values(raw_orders_df, "ville_livraison").withColumn(
                "source_name", lit("orders")
            ),
            _count_raw_values(raw_customers_df, "ville").withColumn(
                "source_name", lit("customers")
            ),
        ]
    )
    harmonized_df = gazetteer.harmonize(
        city_counts_df.withColumn("ville", col("raw_value")), "ville", outcome="outcome"
    )
    return harmonized_df.select(
        "source_name", "raw_value", "ville", "outcome", "n_rows"
    )


def city_suggestions(city_profile_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Fuzzy-match the unmatched values from :func:`profile_city_values` to standard city names.

    Suggests the closest name within an edit distance of 2. ``n_candidates`` counts the cities tied
    at the smallest distance; ties go to the first city listed.
    """
    unmatched_df = materialize(
        city_profile_df.filter("outcome = 'unmatched'")
        .groupBy(fold("raw_value").alias("spelling"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("spelling != ''")
    )
    city_names_df = cities_df.selectExpr(
        "line_no", "nom_ville_standard", "lower(nom_ville_standard) AS name"
    )
    candidates_df = (
        edit_distance_join(
            unmatched_df.select("spelling"),
            "spelling",
            city_names_df,
            "name",
            MAX_EDIT_DISTANCE,
        )
        .groupBy("spelling", "distance")
        .agg(
            min_by("nom_ville_standard", "line_no").alias("suggested_city"),
            count("*").cast("int").alias("n_candidates"),
        )
    )
    return (
        unmatched_df.join(
            first_per_key(candidates_df, ["spelling"], ["distance"]), "spelling", "left"
        )
        .fillna({"n_candidates": 0})
        .select("spelling", "n_rows", "suggested_city", "distance", "n_candidates")
    )


def city_suggestions_from_sources(sources: Sources) -> DataFrame:
    """Run :func:`city_suggestions` on the order and customer feeds in ``sources``."""
    gazetteer = Gazetteer.of(sources)
    city_profile_df = profile_city_values(
        sources.open(feeds.ORDERS), sources.open(feeds.CUSTOMERS), gazetteer
    )
    return city_suggestions(city_profile_df, gazetteer.cities)
