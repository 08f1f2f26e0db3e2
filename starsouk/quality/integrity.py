"""Referential integrity checks on the fact table and revenue reconciliation with the marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit

from starsouk import schema
from starsouk.functions.measures import sum_money, total
from starsouk.functions.text import fold, or_blank
from starsouk.model.calendar import is_in_calendar
from starsouk.model.star import StarSchema
from starsouk.operators.frames import union_all
from starsouk.storage.table import Table

log = logging.getLogger(__name__)

_MART_REVENUE_COLUMNS = {
    schema.MONTHLY_MART: "monthly_revenue",
    schema.REGION_MART: "region_revenue",
    schema.CATEGORY_MART: "category_revenue",
}


def find_orphan_customers(star: StarSchema) -> DataFrame:
    """Return fact table customer ids missing from the dimension, with order count and revenue.

    The dimension's ids are unioned and aggregated with the orders. This needs only one shuffle,
    and map-side aggregation reduces skewed customer keys before it.
    """
    orders_df = star.orders.select("id_client", "montant_ligne")
    known_ids_df = star.customers.selectExpr("id_client", "true AS known")
    return (
        union_all([orders_df, known_ids_df])
        .groupBy("id_client")
        .agg(
            count("*").alias("nb_commandes"),
            sum_money("montant_ligne").alias("chiffre_affaires"),
            F.max("known").alias("known"),
        )
        .filter("known IS NULL")
        .drop("known")
    )


def with_orphan_cause(orphans_df: DataFrame, raw_customers_df: DataFrame) -> DataFrame:
    """Add ``cause``: ``deduplicated`` if the id is in the raw extract, otherwise ``unknown``."""
    source_ids_df = raw_customers_df.select(
        or_blank("id_client").alias("id_client")
    ).distinct()
    causes_df = source_ids_df.withColumn("cause", lit("deduplicated"))
    return orphans_df.join(causes_df, "id_client", "left").fillna({"cause": "unknown"})


def find_mistyped_customers(star: StarSchema) -> DataFrame:
    """Return orphan ids matching a known id ignoring case and padding, with the smallest match."""
    candidates_df = (
        star.accounts.groupBy(fold("id_client").alias("folded"))
        .agg(
            F.min("id_client").alias("suggested_id_client"),
            count("*").alias("n_candidates"),
        )
        .filter("folded != ''")
    )
    return (
        find_orphan_customers(star)
        .join(candidates_df, fold("id_client") == col("folded"))
        .drop("folded")
    )


def warn_of_orphans(orphans_df: DataFrame) -> None:
    """Log a warning with the number of orphan ids, if there are any. Their orders stay loaded."""
    orphan_count = orphans_df.count()
    if orphan_count:
        log.warning(
            "%d customer ids of the fact are not in %s",
            orphan_count,
            schema.DIM_CUSTOMER.name,
        )


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """Report orphan rows, distinct orphan keys and their revenue for each fact table foreign key.

    Fact and dimension keys are unioned into one aggregation instead of four joins, so the fact
    table is scanned once and duplicate or skewed keys add no cost.
    """
    dimensions = {
        "id_temps": star.calendar,
        "id_region": star.regions,
        "id_client": star.customers,
        "id_produit": star.products,
    }
    string_casts = [f"string({key}) AS {key}" for key in dimensions]
    fact_keys_df = star.located_orders.selectExpr(
        "1 AS facts", "montant_ligne", *string_casts
    ).unpivot(["facts", "montant_ligne"], list(dimensions), "key_column", "value")
    dimension_key_dfs = [
        df.selectExpr(
            f"'{key}' AS key_column", f"string({key}) AS value", "true AS known"
        )
        for key, df in dimensions.items()
    ]
    placeholder_df = fact_keys_df.sparkSession.range(1).select(
        explode(lit(list(dimensions))).alias("key_column"), lit(True).alias("known")
    )
    is_orphan = isnull("known")
    return (
        union_all([fact_keys_df, *dimension_key_dfs, placeholder_df])
        .groupBy("key_column", "value")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("montant_ligne").alias("revenue"),
            F.max("known").alias("known"),
        )
        .groupBy("key_column")
        .agg(
            total("facts").alias("n_facts"),
            total("facts", is_orphan).alias("n_orphan_rows"),
            count_if(is_orphan).alias("n_orphan_keys"),
            sum_money("revenue", is_orphan).alias("orphan_revenue"),
        )
    )


def reconcile_revenue(star: StarSchema, marts: Mapping[Table, DataFrame]) -> DataFrame:
    """Compare monthly revenue in the fact table and each mart, and break down the differences.

    When the marts are up to date, fact revenue exceeds the monthly mart by ``outside_calendar``.
    The monthly mart exceeds the region mart by ``unknown_region`` and the category mart by
    ``unknown_product``.
    """
    is_unknown_region = col("id_region") == schema.UNKNOWN_REGION_KEY
    product_revenue_df = (
        star.located_orders.selectExpr(
            "*",
            "smallint(id_temps div 10000) AS annee",
            "smallint(id_temps div 100 % 100) AS mois",
        )
        .withColumn("in_calendar", is_in_calendar(star.calendar))
        .groupBy("annee", "mois", "in_calendar", "id_produit")
        .agg(
            sum_money("montant_ligne").alias("revenue"),
            sum_money("montant_ligne", is_unknown_region).alias("unplaced"),
        )
    )
    fact_revenue_df = product_revenue_df.join(
        star.products.selectExpr("id_produit", "true AS listed"), "id_produit", "left"
    ).selectExpr(
        "annee",
        "mois",
        "revenue AS fact_revenue",
        "IF(in_calendar, 0, revenue) AS outside_calendar",
        "IF(in_calendar, unplaced, 0) AS unknown_region",
        "IF(in_calendar AND listed IS NULL, revenue, 0) AS unknown_product",
    )
    mart_revenue_dfs = [
        marts[mart].selectExpr("annee", "mois", f"chiffre_affaires AS {name}")
        for mart, name in _MART_REVENUE_COLUMNS.items()
    ]
    discrepancy_columns = ("outside_calendar", "unknown_region", "unknown_product")
    amount_columns = (
        "fact_revenue",
        *_MART_REVENUE_COLUMNS.values(),
        *discrepancy_columns,
    )
    return (
        union_all([fact_revenue_df, *mart_revenue_dfs])
        .groupBy("annee", "mois")
        .agg(*[sum_money(name).alias(name) for name in amount_columns])
    )
