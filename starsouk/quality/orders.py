"""Order feed issues that cleaning hides: conflicting duplicates, price outliers, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from starsouk.cleaning.orders import apply_validation_rules, is_clean
from starsouk.functions.dates import calendar_months_between
from starsouk.functions.measures import MONEY_TOTAL_TYPE, sum_money, safe_divide
from starsouk.functions.text import fold
from starsouk.model.star import StarSchema
from starsouk.operators.quantiles import lower_medians
from starsouk.operators.skew import salted_join, with_group_totals
from starsouk.schema import ORDER_FIELDS
from starsouk.storage.scratch import materialize

OUTLIER_FACTOR = 5

# Splits the 10^10 possible prices into 10^6 buckets of 10^4 prices each.
PRICE_BUCKET_WIDTH = 100


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Report how the rows differ for each duplicated order id.

    ``valid_copy_lost`` flags orders that cleaning drops because the first occurrence is invalid,
    even though a later one is valid.
    """
    compared_columns = sorted(set(ORDER_FIELDS) - {"id_commande"})
    orders_df = raw_df.select("line_no", *ORDER_FIELDS).fillna("")
    versions_df = (
        with_group_totals(
            orders_df, "id_commande", {"copies": count("*")}, row_id="line_no"
        )
        .filter("copies > 1")
        .groupBy(*ORDER_FIELDS)
        .agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    differing_columns = [
        when(F.min(name) != F.max(name), name) for name in compared_columns
    ]
    return (
        apply_validation_rules(versions_df)
        .groupBy("id_commande")
        .agg(
            F.sum("copies").alias("n_copies"),
            F.min("line_no").alias("first_line_no"),
            count("*").alias("n_versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
            (F.max(is_clean()) & ~min_by(is_clean(), "line_no")).alias(
                "valid_copy_lost"
            ),
        )
    )


def find_reentered_orders(star: StarSchema) -> DataFrame:
    """Return orders whose id differs from an earlier order's only by case or padding.

    Deduplication matches ids exactly, so both reach the fact table. ``same_order`` is true when
    customer, product, date and amount also match, meaning the revenue is double-counted.
    """
    content = struct("id_client", "id_produit", "id_temps", "montant_ligne").alias(
        "content"
    )
    orders_df = star.orders.select(
        fold("id_commande").alias("folded"), "received_at", "id_commande", content
    )
    first_order_agg = {"first": F.min(struct("received_at", "id_commande", "content"))}
    return (
        with_group_totals(
            materialize(orders_df), "folded", first_order_agg, row_id="id_commande"
        )
        .filter("folded != '' AND id_commande != first.id_commande")
        .selectExpr(
            "id_commande",
            "first.id_commande AS first_id_commande",
            "content = first.content AS same_order",
            "content.montant_ligne",
        )
    )


def find_price_outliers(star: StarSchema, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return orders priced above ``median * factor`` or below ``median / factor``.

    Uses the exact median unit price of each product.
    """
    prices_df = materialize(
        star.orders.filter("id_produit != ''").select(
            "id_commande", "id_produit", "prix_unitaire"
        )
    )
    medians_df = lower_medians(
        prices_df, "id_produit", "prix_unitaire", PRICE_BUCKET_WIDTH
    )
    price = col("prix_unitaire")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_join(
            prices_df, medians_df, "id_produit", row_id="id_commande", how="inner"
        )
        .filter(direction.isNotNull())
        .select(
            *prices_df.columns,
            median.alias("median_price"),
            col("n_rows").alias("product_orders"),
            direction.alias("direction"),
        )
    )


def compute_late_restatements(star: StarSchema) -> DataFrame:
    """Compute each order month's cumulative revenue by arrival delay in months."""
    months_late = greatest(
        calendar_months_between("date_complete", "received_at"), lit(0)
    )
    month_window = Window.partitionBy("order_month")
    cumulative_revenue = F.sum("chiffre_affaires").over(
        month_window.orderBy("months_late")
    )
    return (
        star.dated(star.orders)
        .groupBy(
            trunc("date_complete", "month").alias("order_month"),
            months_late.alias("months_late"),
        )
        .agg(
            count("*").alias("nb_commandes"),
            sum_money("montant_ligne").alias("chiffre_affaires"),
        )
        .withColumns(
            {
                "revenue_known": cumulative_revenue.cast(MONEY_TOTAL_TYPE),
                "share_known": safe_divide(
                    cumulative_revenue, F.sum("chiffre_affaires").over(month_window)
                ),
            }
        )
    )
