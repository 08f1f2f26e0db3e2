"""Entry points that apply the cleaning rules to a directory of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsouk.cleaning import customers, orders, products, spellings
from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.identity import identity_clusters
from starsouk.logs import log_counts
from starsouk.operators.frames import aggregate_counters
from starsouk.schema import ORDER_FIELDS, PRODUCT_DESCRIPTORS
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import materialize


def _validated_customers(sources: Sources) -> DataFrame:
    return customers.validate_fields(sources.open(feeds.CUSTOMERS), sources.run_date)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, valid orders with typed, normalized values and log counts per rule."""
    sources = Sources(spark, data_dir)
    columns = ["line_no", *ORDER_FIELDS, "montant_ligne", "a_retour"]
    validated_df = orders.with_clean_values(
        orders.validate_orders(sources.open(feeds.ORDERS))
    )
    staged_df = materialize(validated_df.select(*columns, "reason"))
    log_counts(
        "orders",
        aggregate_counters(staged_df, orders.order_audit_metrics(), "rule", "n_rows"),
    )
    valid_df = staged_df.filter(orders.is_clean()).select(*columns)
    return Gazetteer.of(sources).harmonize(valid_df, "ville_livraison")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized customer per email, with city and region, and log counts per rule."""
    sources = Sources(spark, data_dir)
    raw_df = sources.open(feeds.CUSTOMERS)
    cleaned_df = materialize(
        customers.clean_customers(raw_df, Gazetteer.of(sources), sources.run_date)
    )
    log_counts("customers", customers.customer_audit(raw_df, cleaned_df))
    return cleaned_df.select(
        "line_no",
        "id_client",
        "nom",
        "prenom",
        "nom_complet",
        "email",
        "email_valide",
        "sexe",
        "date_naissance",
        "age",
        "ville",
        "region_admin",
        "zone_geo",
        "segment",
        "date_inscription",
        "canal_acquisition",
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned products with price bands and log inactive and missing-price counts."""
    cleaned_df = products.clean_products(Sources(spark, data_dir).open(feeds.PRODUCTS))
    log_counts("products", products.product_audit(cleaned_df))
    price_columns = ("prix_catalogue", "prix_manquant", "tranche_prix")
    return cleaned_df.select(
        "line_no",
        "id_produit",
        "nom",
        *PRODUCT_DESCRIPTORS,
        *price_columns,
        "actif",
        "date_creation",
    )


def city_alias_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from each lowercase name, code or variant to one standard city."""
    return Gazetteer.of(Sources(spark, data_dir)).aliases


def harmonize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city value with its standard name and row count."""
    sources = Sources(spark, data_dir)
    return spellings.profile_city_values(
        sources.open(feeds.ORDERS), sources.open(feeds.CUSTOMERS), Gazetteer.of(sources)
    )


def suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest standard city name for each spelling that matches no alias."""
    return spellings.city_suggestions_from_sources(Sources(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order and delivery date with its matching format and parsed value."""
    return spellings.profile_date_values(Sources(spark, data_dir).open(feeds.ORDERS))


def normalize_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status with its canonical value."""
    return spellings.profile_status_values(Sources(spark, data_dir).open(feeds.ORDERS))


def customer_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer row to the record that survives deduplication by email."""
    df = customers.with_survivor_columns(_validated_customers(Sources(spark, data_dir)))
    survivor_columns = ("survivor_line_no", "survivor_id_client")
    return df.select(
        "line_no", "id_client", "email_norm", "kept", *survivor_columns, "group_size"
    )


def validate_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender, dates, age and email validity of every customer row."""
    validated_df = _validated_customers(Sources(spark, data_dir))
    birth_columns = ("date_naissance", "birth_implausible", "age")
    return validated_df.select(
        "line_no", "sexe", *birth_columns, "date_inscription", "email_valide"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer rows linked transitively by id, email, or name and birth date."""
    sources = Sources(spark, data_dir)
    return identity_clusters(sources.open(feeds.CUSTOMERS), sources.run_date)
