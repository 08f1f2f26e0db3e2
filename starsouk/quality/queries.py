"""Entry points that run the data quality reports on a directory of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsouk import schema
from starsouk.cleaning import customers, orders, products
from starsouk.cleaning.cities import Gazetteer
from starsouk.model.marts import MART_DEFINITIONS
from starsouk.model.star import DerivedStarSchema, StoredStarSchema, open_star_schema
from starsouk.operators.frames import aggregate_counters, union_all
from starsouk.quality import integrity, profiles
from starsouk.quality.orders import (
    find_conflicting_duplicates,
    compute_late_restatements,
    find_price_outliers,
    find_reentered_orders,
)
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import materialize
from starsouk.storage.warehouse import Warehouse

# Join and grouping keys for orders, and the minimum row share for a value to count as a hot key.
ORDER_KEYS = ("id_client", "id_produit", "id_livreur", "ville_livraison")
DOMINANT_SHARE = 0.01


def profile_blank_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty strings per column in the raw order, customer and product feeds."""
    sources = Sources(spark, data_dir)
    profiled_feeds = (feeds.ORDERS, feeds.CUSTOMERS, feeds.PRODUCTS)
    return profiles.count_blank_fields(
        {feed.name: sources.open(feed) for feed in profiled_feeds}
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products, couriers and city spellings in at least 1% of raw order rows."""
    raw_df = Sources(spark, data_dir).open(feeds.ORDERS)
    frequent_df = profiles.find_frequent_values(raw_df, ORDER_KEYS, DOMINANT_SHARE)
    return frequent_df.withColumnRenamed("n_rows", "approx_rows")


def audit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows that each cleaning rule removes or repairs."""
    validated_df = orders.validate_orders(Sources(spark, data_dir).open(feeds.ORDERS))
    return aggregate_counters(
        orders.with_clean_values(validated_df),
        orders.order_audit_metrics(),
        "rule",
        "n_rows",
    )


def audit_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer rows that each cleaning rule removes or flags."""
    sources = Sources(spark, data_dir)
    raw_df = sources.open(feeds.CUSTOMERS)
    deduplicated_df = customers.deduplicate_by_email(
        customers.validate_fields(raw_df, sources.run_date)
    )
    return customers.customer_audit(raw_df, deduplicated_df)


def audit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue records that are inactive or missing a price."""
    raw_df = Sources(spark, data_dir).open(feeds.PRODUCTS)
    return products.product_audit(products.clean_products(raw_df))


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected order rows and return each with the rule it failed."""
    validated_df = orders.validate_orders(Sources(spark, data_dir).open(feeds.ORDERS))
    warehouse = Warehouse.temporary(spark)
    rejected_df = validated_df.filter("reason IS NOT NULL").withColumns(
        orders.rejection_details()
    )
    warehouse.replace(schema.REJECTED_ORDERS, rejected_df)
    stored_df = warehouse.read(schema.REJECTED_ORDERS)
    return stored_df.select(
        "line_no", "id_commande", "reason", "first_line_no", "bad_value"
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated orders, their conflicting columns and whether a valid row was lost."""
    return find_conflicting_duplicates(Sources(spark, data_dir).open(feeds.ORDERS))


def mistyped_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that deduplication missed because their ids differ in case or padding."""
    return find_reentered_orders(open_star_schema(spark, data_dir))


def orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's orphan customer ids with their cause, and warn with their count."""
    sources = Sources(spark, data_dir)
    orphans_df = integrity.find_orphan_customers(DerivedStarSchema(sources))
    orphan_causes_df = materialize(
        integrity.with_orphan_cause(orphans_df, sources.open(feeds.CUSTOMERS))
    )
    integrity.warn_of_orphans(orphan_causes_df)
    return orphan_causes_df


def mistyped_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan customer ids matching a known id ignoring case and padding, with revenue."""
    return integrity.find_mistyped_customers(open_star_schema(spark, data_dir))


def fact_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan orders and their revenue for each of the fact table's four foreign keys."""
    return integrity.check_referential_integrity(open_star_schema(spark, data_dir))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue in the three marts against the fact table."""
    star = open_star_schema(spark, data_dir)
    if isinstance(star, StoredStarSchema):
        marts = {mart: star.warehouse.read(mart) for mart in schema.MARTS}
    else:
        foreign_keys = ("id_temps", "id_region", "id_client", "id_produit")
        fact_df = star.located_orders.select(
            *foreign_keys, "quantite", "montant_ligne", "a_retour"
        )
        star = star.with_orders(materialize(fact_df))
        marts = {
            mart: build_mart(star) for mart, build_mart in MART_DEFINITIONS.items()
        }
    return integrity.reconcile_revenue(star, marts)


def late_order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving orders restate monthly revenue, to size the refresh lookback."""
    return compute_late_restatements(open_star_schema(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced above five times or below one fifth of their product's median price."""
    return find_price_outliers(open_star_schema(spark, data_dir))
