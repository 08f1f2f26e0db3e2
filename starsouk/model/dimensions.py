"""The customer (SCD type 2) and product (SCD type 1) dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, when

from starsouk.cleaning import customers
from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.products import clean_products
from starsouk.functions.numbers import fits_sql_type, parse_number
from starsouk.functions.text import or_blank
from starsouk.operators.history import build_scd2_versions
from starsouk.operators.numbering import number_rows
from starsouk.operators.ranking import first_per_key
from starsouk.schema import CUSTOMER_CHANGES, DIM_PRODUCT
from starsouk.settings import DEFAULTS, Settings

TRACKED_CUSTOMER_COLUMNS = ("ville", "segment")


def build_customer_dimension(
    raw: DataFrame, gazetteer: Gazetteer, run_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build version 1 of every cleaned customer, valid from the run date, with surrogate keys."""
    deduplicated = customers.deduplicate_by_email(
        customers.validate_fields(raw, run_date, settings)
    )
    keyed = number_rows(deduplicated, customers.latest_signup_ordering(), "sk_client")
    return customers.standardize_customers(keyed, gazetteer).withColumns(
        {
            "date_debut_validite": lit(run_date),
            "date_fin_validite": lit(None).cast("date"),
            "est_courant": lit(True),
            "version": lit(1).cast("smallint"),
        }
    )


def to_initial_changes(snapshot: DataFrame, effective_date: Column) -> DataFrame:
    """Convert a customer snapshot to the initial change record of each customer's history."""
    return CUSTOMER_CHANGES.conform(snapshot.withColumn("change_date", effective_date))


def build_customer_versions(changes: DataFrame) -> DataFrame:
    """Build SCD type 2 versions, without surrogate keys, from customers' full change history.

    A change of city or segment creates a new version; other changes overwrite the current one.
    """
    versions = build_scd2_versions(
        changes, "id_client", "change_date", "update_id", TRACKED_CUSTOMER_COLUMNS
    )
    return versions.withColumns(
        {"est_courant": isnull("valid_to"), "version": col("version").cast("smallint")}
    ).withColumnsRenamed(
        {"valid_from": "date_debut_validite", "valid_to": "date_fin_validite"}
    )


def product_rejection_reason() -> Column:
    """Return the rejection reason for a raw catalogue record, or null if it is valid."""
    price_in_range = fits_sql_type(
        parse_number(col("prix_catalogue")), DIM_PRODUCT.columns["prix_catalogue"]
    )
    return when(or_blank("id_produit") == "", "missing_id").when(
        ~price_in_range, "out_of_range"
    )


def _to_dimension_rows(raw: DataFrame, settings: Settings) -> DataFrame:
    price = col("prix_catalogue").cast(DIM_PRODUCT.columns["prix_catalogue"])
    cleaned = clean_products(raw, settings).withColumnRenamed("nom", "nom_produit")
    return cleaned.withColumn("prix_catalogue", price)


def build_product_records(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean every valid catalogue record and map it to the dimension's columns."""
    return _to_dimension_rows(raw.filter(product_rejection_reason().isNull()), settings)


def _get_latest_records(raw: DataFrame) -> DataFrame:
    return first_per_key(
        raw.filter(product_rejection_reason().isNull()),
        ["id_produit"],
        [desc("line_no")],
    )


def get_latest_products(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest valid record for each product.

    Inactive products are kept because historical orders reference them.
    """
    return _to_dimension_rows(_get_latest_records(raw), settings)


def product_dimension(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows of :func:`get_latest_products` with surrogate keys in catalogue order."""
    keyed = number_rows(_get_latest_records(raw), ["line_no"], "sk_produit")
    return _to_dimension_rows(keyed, settings)
