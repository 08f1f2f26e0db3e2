"""Entry points for the business reports.

``data_dir`` is a directory of raw feeds or the root of a built warehouse. Reports that read a
feed directly require the raw feed directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsouk.analytics import (
    customers,
    extracts,
    geography,
    operations,
    products,
    seasons,
    sketches,
)
from starsouk.model.star import open_star_schema
from starsouk.sources import feeds
from starsouk.sources.locations import DEFAULT_RUN_DATE, Sources
from starsouk.storage.warehouse import Warehouse


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to all four dimensions to build a denormalized table for dashboards."""
    return extracts.order_details(open_star_schema(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, units, revenue and returns for every calendar day."""
    return extracts.daily_sales(open_star_schema(spark, data_dir))


def ramadan_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's average daily revenue during Ramadan with the rest of the year."""
    return seasons.ramadan_uplift(open_star_schema(spark, data_dir))


def season_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by sales period. Periods may overlap."""
    periods = Sources(spark, data_dir).open(feeds.SEASON_PERIODS)
    return seasons.season_period_sales(open_star_schema(spark, data_dir), periods)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales and exact customer counts by city, province, region and overall."""
    return geography.geography_rollup(open_star_schema(spark, data_dir))


def regional_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, MoM and YoY growth and YTD revenue per region."""
    return geography.regional_revenue_trend(open_star_schema(spark, data_dir))


def city_market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's customers and revenue with its population."""
    return geography.city_market_penetration(open_star_schema(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by delivered revenue per region and quarter."""
    return products.top_products_by_region(open_star_schema(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by delivered revenue and assign ABC classes."""
    return products.product_abc_classes(open_star_schema(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, returns and paid-to-list price ratio per supplier and year."""
    return products.supplier_scorecard(open_star_schema(spark, data_dir))


def subcategory_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcategory pairs bought by the same customers, for cross-selling."""
    return products.subcategory_affinity(open_star_schema(spark, data_dir))


def courier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, returns and delivery time per courier and year."""
    return operations.courier_performance(open_star_schema(spark, data_dir))


def payment_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by payment method, broken down by order status."""
    return operations.payment_status_mix(open_star_schema(spark, data_dir))


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by customer segment and home city as of the order date."""
    return customers.sales_by_customer_version(open_star_schema(spark, data_dir))


def customer_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer relocations per month by origin and destination region."""
    return customers.customer_region_moves(open_star_schema(spark, data_dir))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers, revenue and returns by gender, age decade and channel."""
    return customers.sales_by_demographics(open_star_schema(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5."""
    return customers.customer_rfm_scores(
        open_star_schema(spark, data_dir), DEFAULT_RUN_DATE
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each sign-up cohort."""
    return customers.cohort_retention(open_star_schema(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active customers and trailing revenue."""
    return customers.rolling_active_customers(open_star_schema(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per region and month, quarter or year from stored HLL sketches."""
    warehouse = Warehouse.temporary(spark)
    monthly_sketches = sketches.customer_sketches(open_star_schema(spark, data_dir))
    warehouse.replace(sketches.CUSTOMER_SKETCHES, monthly_sketches)
    return sketches.active_customers(warehouse.read(sketches.CUSTOMER_SKETCHES))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 order amount per month and category."""
    return sketches.basket_quantiles(open_star_schema(spark, data_dir))
