"""Entry points that replay a stored feed through a streaming job and return the stored result.

The feed is replayed in three batches; the job stops after each and restarts from its checkpoint.
Each call uses a new warehouse in the cluster's shared scratch directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsouk import schema
from starsouk.cleaning.cities import Gazetteer
from starsouk.plans.customers import load_customers
from starsouk.plans.products import load_products
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.warehouse import Warehouse
from starsouk.streaming import summaries, tables
from starsouk.streaming.inbox import replay


def _replay_summary(summary: summaries.OrderSummary, sources: Sources) -> DataFrame:
    replay(sources.open(feeds.ORDERS), "line_no", summary.start)
    return summary.warehouse.read(summary.table)


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by appending streamed orders exactly once."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    start_query = partial(
        tables.ingest_orders, warehouse, gazetteer=Gazetteer.of(sources)
    )
    replay(sources.open(feeds.ORDERS), "line_no", start_query)
    return warehouse.read(schema.FACT_ORDERS)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history, handling late, duplicate and out-of-order updates."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    load_customers(warehouse, sources)
    start_query = partial(
        tables.ingest_customer_updates,
        warehouse,
        gazetteer=Gazetteer.of(sources),
        run_date=sources.run_date,
    )
    replay(sources.open(feeds.CUSTOMER_UPDATES), "received_at", start_query)
    return warehouse.read(schema.DIM_CUSTOMER).select(*schema.CUSTOMER_HISTORY_COLUMNS)


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, upserting catalog documents as they arrive."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources(spark, data_dir)
    load_products(warehouse, sources)
    replay(
        sources.open(feeds.CATALOG_FILES),
        "file_id",
        partial(tables.ingest_catalog, warehouse),
    )
    return warehouse.read(schema.DIM_PRODUCT)


def stream_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart incrementally from micro-batches of orders."""
    summary = summaries.MonthlyPerformance(Warehouse.temporary(spark))
    return _replay_summary(summary, Sources(spark, data_dir))


def stream_daily_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per city, counting orders more than a week late separately."""
    sources = Sources(spark, data_dir)
    summary = summaries.DailyCitySales(
        Warehouse.temporary(spark), Gazetteer.of(sources)
    )
    return _replay_summary(summary, sources)


def stream_order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count received and rejected orders per day and validation rule."""
    summary = summaries.OrderQuality(Warehouse.temporary(spark))
    return _replay_summary(summary, Sources(spark, data_dir))
