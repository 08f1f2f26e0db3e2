"""Entry points that run each batch job end to end on a directory of feeds.

Each call creates a temporary warehouse in the cluster's shared scratch directory and reads its
result from there. To maintain a persistent warehouse, use the CLI or call the jobs directly.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsouk import schema
from starsouk.cleaning import spellings
from starsouk.cleaning.cities import Gazetteer
from starsouk.functions.measures import sum_money, total
from starsouk.model import slices
from starsouk.operators.frames import union_all
from starsouk.plans import customers, marts, orders, products, update
from starsouk.quality.profiles import build_data_dictionary
from starsouk.settings import RAMADAN_PERIODS, Calendar
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import materialize, staging
from starsouk.storage.warehouse import Warehouse

# Exclusive cutoff dates for the first and second order loads.
LOAD_CUTOFFS = ("2026-05-01", "2026-12-01")

# The year and month used by the date-filtered slices.
SLICED_MONTH = (2025, 3)

# The first update receives the data delivered before this date.
FIRST_UPDATE = "2026-09-01"

# An extended date range that also flags Ramadan 2026.
REVISED_CALENDAR = Calendar(
    date(2015, 1, 1),
    date(2035, 12, 31),
    (*RAMADAN_PERIODS, (date(2026, 2, 18), date(2026, 3, 19))),
)


def _new_namespace() -> str:
    return f"dwh_{uuid.uuid4().hex}"


def _arrived_before(cutoff: str) -> Column:
    """Check ``received_at < cutoff``. Nulls yield false, so those rows go into the last load."""
    return (col("received_at") < cutoff).eqNullSafe(True)


def customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension, merge all updates and return one row per version."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    customers.load_customers(warehouse, sources)
    updates_df = sources.open(feeds.CUSTOMER_UPDATES)
    customers.merge_customer_updates(
        warehouse, updates_df, Gazetteer.of(sources), sources.run_date, "updates"
    )
    return warehouse.read(schema.DIM_CUSTOMER).select(*schema.CUSTOMER_HISTORY_COLUMNS)


def product_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, upsert all catalogue files and return each product's outcome."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    products.load_products(warehouse, sources)
    products.upsert_catalog(warehouse, sources.open(feeds.CATALOG_FILES), "documents")
    dimension_df = warehouse.read(schema.DIM_PRODUCT, hidden=True).fillna(
        {"outcome": "unchanged"}
    )
    return dimension_df.select(*schema.DIM_PRODUCT.columns, "outcome")


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders in three loads by arrival time, replay the last and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    raw_df = sources.open(feeds.ORDERS)
    gazetteer = Gazetteer.of(sources)
    assigned_load_no = 3 - sum(
        _arrived_before(cutoff).cast("int") for cutoff in LOAD_CUTOFFS
    )
    for load_no in (1, 2, 3, 3):
        orders.append_orders(
            warehouse, raw_df.filter(assigned_load_no == load_no), gazetteer, load_no
        )
    fact_df = warehouse.read(schema.FACT_ORDERS, hidden=True)
    return fact_df.select(*schema.FACT_ORDERS.columns, "load_no")


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, append the delivered CSV files and return the appended orders."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    orders.load_fact(warehouse, sources)
    orders.append_order_files(
        warehouse, sources.open(feeds.ORDER_FILES), Gazetteer.of(sources), 1
    )
    appended_df = warehouse.read(schema.FACT_ORDERS, hidden=True).filter("load_no = 1")
    return appended_df.select(*schema.FACT_ORDERS.columns, "file_id", "record_no")


def rekey_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, rekey merged accounts' orders to the surviving id and return them."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    orders.load_fact(warehouse, sources)
    orders.rekey_orders(warehouse, sources)
    rekeyed_df = warehouse.read(schema.FACT_ORDERS, hidden=True).filter(
        "old_id_client IS NOT NULL"
    )
    return rekeyed_df.selectExpr(
        "id_commande", "old_id_client", "id_client AS new_id_client", "montant_ligne"
    )


def fact_layout_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table in a data-skipping layout and return totals for ten typical slices."""
    warehouse = Warehouse.temporary(spark)
    orders.load_fact(warehouse, Sources(spark, data_dir))
    fact_df = warehouse.read(schema.FACT_ORDERS, hidden=True)
    key_columns = {
        "customer": "id_client",
        "product": "id_produit",
        "courier": "id_livreur",
        "payment": "mode_paiement",
    }
    top_values = slices.most_frequent_values(fact_df, list(key_columns.values()))
    all_time_filters = {
        **{
            name: col(column) == top_values[column]
            for name, column in key_columns.items()
        },
        "region": col("id_region") == 1,
        "delivered": col("statut_commande") == schema.DELIVERED,
        "returned": col("a_retour") == 1,
    }
    month_filters = {
        "month": lit(True),
        "month_region": all_time_filters["region"],
        "month_product": all_time_filters["product"],
    }
    month_df = fact_df.filter(slices.in_month(*SLICED_MONTH))
    return slices.aggregate_slices(fact_df, all_time_filters).union(
        slices.aggregate_slices(month_df, month_filters)
    )
