"""Entry points that build one warehouse table from a directory of feeds, write it and read it back.

Each call writes its table to a new warehouse in the cluster's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsouk import schema
from starsouk.model.marts import MART_DEFINITIONS
from starsouk.model.star import open_star_schema
from starsouk.sources.locations import Sources
from starsouk.storage.table import Table
from starsouk.storage.warehouse import Warehouse


def _materialize_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(mart, MART_DEFINITIONS[mart](open_star_schema(spark, data_dir)))
    return warehouse.read(mart)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders, revenue, average order value and returns by city and month."""
    return _materialize_mart(spark, data_dir, schema.REGION_MART)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of units, revenue and returns by subcategory, brand, price band and month."""
    return _materialize_mart(spark, data_dir, schema.CATEGORY_MART)


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders, customers, revenue and returns by month and Ramadan flag."""
    return _materialize_mart(spark, data_dir, schema.MONTHLY_MART)
