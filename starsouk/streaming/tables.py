"""Streaming ingestion into the star schema. Each micro-batch reuses the batch load logic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsouk.cleaning.cities import Gazetteer
from starsouk.plans.customers import merge_customer_updates
from starsouk.plans.orders import append_orders
from starsouk.plans.products import upsert_catalog
from starsouk.settings import DEFAULTS, Settings
from starsouk.sources import feeds
from starsouk.storage.warehouse import Warehouse
from starsouk.streaming.inbox import (
    read_feed_stream,
    for_each_batch,
    for_each_order_batch,
)


def ingest_orders(
    warehouse: Warehouse,
    inbox: str,
    gazetteer: Gazetteer,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append incoming orders to the fact table, deduplicating to the first record per order ID."""

    def process_batch(batch_df: DataFrame, seen_ids: DataFrame, batch_id: int) -> None:
        append_orders(
            warehouse,
            batch_df,
            gazetteer,
            batch_id,
            channel="stream",
            remembered=seen_ids,
        )

    orders_df = read_feed_stream(warehouse.spark, feeds.ORDERS, inbox, max_files)
    return for_each_order_batch(warehouse, orders_df, "orders", process_batch, interval)


def ingest_customer_updates(
    warehouse: Warehouse,
    inbox: str,
    gazetteer: Gazetteer,
    run_date: date,
    interval: str | None = None,
    max_files: int | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Merge incoming customer updates into the history by effective date."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_customer_updates(
            warehouse, batch_df, gazetteer, run_date, f"stream-{batch_id}", settings
        )

    updates_df = read_feed_stream(
        warehouse.spark, feeds.CUSTOMER_UPDATES, inbox, max_files
    )
    return for_each_batch(warehouse, updates_df, "customers", process_batch, interval)


def ingest_catalog(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    max_files: int | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert incoming catalog documents into the product dimension, skipping malformed ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_catalog(warehouse, batch_df, f"stream-{batch_id}", settings)

    files_df = read_feed_stream(warehouse.spark, feeds.CATALOG_FILES, inbox, max_files)
    return for_each_batch(warehouse, files_df, "catalog", process_batch, interval)
