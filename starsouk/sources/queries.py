"""Entry points that read and validate source files from a directory of feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsouk.functions.numbers import parse_number
from starsouk.operators.frames import union_all
from starsouk.plans.intake import ingest_files
from starsouk.quality.profiles import profile_columns
from starsouk.session import run_concurrently
from starsouk.sources import extracts, feeds
from starsouk.sources.deliveries import explode_accepted_records
from starsouk.sources.locations import Sources
from starsouk.storage.paths import join_path
from starsouk.storage.scratch import scratch_path
from starsouk.storage.warehouse import Warehouse

_DELIVERY_FEEDS = {"orders": feeds.ORDER_FILES, "products": feeds.CATALOG_FILES}


def _parse_source_files(
    warehouse: Warehouse, data_dir: str, source_name: str
) -> DataFrame:
    files = Sources(warehouse.spark, data_dir).open(_DELIVERY_FEEDS[source_name])
    return ingest_files(warehouse, source_name, files, "all")


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four extracts as CSV and JSON files, read them back and profile every column."""
    sources = Sources(spark, data_dir)
    exports = Sources(spark, scratch_path(spark, "extracts"))

    def export_and_profile(feed: feeds.Feed) -> DataFrame:
        if feed is feeds.PRODUCTS:
            extracts.write_json(
                sources.open(feed), feed, join_path(exports.base, f"{feed.name}.json")
            )
        else:
            extracts.write_csv(
                sources.open(feed), feed, join_path(exports.base, f"{feed.name}.csv")
            )
        return profile_columns(exports.open(feed).select(*feed.fields), feed.name)

    return union_all(
        run_concurrently(
            spark, [partial(export_and_profile, feed) for feed in feeds.EXTRACTS]
        )
    )


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from accepted order files as strings, with file ID and record number."""
    files = _parse_source_files(Warehouse.temporary(spark), data_dir, "orders")
    return explode_accepted_records(files).drop("received_at")


def scan_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from accepted product catalog files, with file ID and record number."""
    files = _parse_source_files(Warehouse.temporary(spark), data_dir, "products")
    records = explode_accepted_records(files).drop("received_at")
    return records.withColumn("prix_catalogue", parse_number(col("prix_catalogue")))


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation status and, if accepted, its record count."""
    warehouse = Warehouse.temporary(spark)
    parsed = [
        _parse_source_files(warehouse, data_dir, source_name)
        for source_name in _DELIVERY_FEEDS
    ]
    return union_all(
        files.selectExpr(
            "source_name",
            "file_id",
            "verdict",
            "bigint(array_size(records)) AS n_records",
        )
        for files in parsed
    )
