"""Entry points that train each model and apply it to unseen data.

``data_dir`` is a directory of raw feeds or the root of a built warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsouk.analytics.customers import buying_behaviour
from starsouk.learning.demand import demand_forecast
from starsouk.learning.orders import predict_delivery_delays, predict_return_risk
from starsouk.learning.prices import estimate_prices
from starsouk.learning.recommendations import recommend_products
from starsouk.learning.segments import customer_segments
from starsouk.model.star import open_star_schema
from starsouk.sources.locations import DEFAULT_RUN_DATE

# Cutoff dates for the train/holdout splits.
ORDER_HOLDOUT_START_DATE = date(2026, 1, 1)
LISTING_HOLDOUT_START_DATE = date(2025, 1, 1)
FORECAST_CUTOFF_DATE = date(2025, 2, 14)
FORECAST_DAYS = 56


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probabilities for orders from 2026 onward, training on earlier orders."""
    return predict_return_risk(
        open_star_schema(spark, data_dir), ORDER_HOLDOUT_START_DATE
    )


def delivery_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to delivery for orders from 2026 onward, training on earlier orders."""
    return predict_delivery_delays(
        open_star_schema(spark, data_dir), ORDER_HOLDOUT_START_DATE
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecast and actual units per category for eight weeks around Ramadan 2025."""
    return demand_forecast(
        open_star_schema(spark, data_dir), FORECAST_CUTOFF_DATE, FORECAST_DAYS
    )


def customer_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return customer_segments(
        buying_behaviour(open_star_schema(spark, data_dir), DEFAULT_RUN_DATE)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten active products per customer, based on orders before 2026."""
    return recommend_products(
        open_star_schema(spark, data_dir), ORDER_HOLDOUT_START_DATE
    )


def catalog_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate list prices for unpriced products and a holdout set listed from 2025 onward."""
    return estimate_prices(
        open_star_schema(spark, data_dir).products, LISTING_HOLDOUT_START_DATE
    )
