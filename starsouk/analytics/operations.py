"""Delivery and payment reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from starsouk import schema
from starsouk.functions.measures import sum_money, safe_divide, total
from starsouk.model.star import StarSchema

# Maps each revenue column to the order statuses it includes.
STATUS_REVENUE = {
    "delivered_revenue": (schema.DELIVERED,),
    "returned_revenue": (schema.RETURNED,),
    "cancelled_revenue": (schema.CANCELLED,),
    "open_revenue": schema.OPEN_STATUSES,
    "unknown_revenue": (schema.UNKNOWN_STATUS,),
}


def courier_performance(star: StarSchema) -> DataFrame:
    """Compute volume, returns and exact mean, median and p90 delivery time per courier and year.

    Orders are pre-aggregated by delivery time in days, so percentiles come from a small histogram
    regardless of volume. Deliveries dated before their order are counted separately.
    """
    group_cols = ["id_livreur", "annee"]
    delivery_days = col("delay")
    histogram = (
        star.dated(star.orders)
        .groupBy(
            *group_cols, datediff("date_livraison", "date_complete").alias("delay")
        )
        .agg(
            count("*").alias("orders"),
            count_if(col("statut_commande") == schema.DELIVERED).alias("delivered"),
            F.sum("a_retour").alias("returns"),
        )
        .withColumn("timed", when(delivery_days >= 0, col("orders")))
        .withColumn(
            "within",
            F.sum("timed").over(Window.partitionBy(*group_cols).orderBy(delivery_days)),
        )
        .withColumn("all_timed", F.sum("timed").over(Window.partitionBy(*group_cols)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("within") * 100 >= col("all_timed") * percent, delivery_days)
        )

    return histogram.groupBy(*group_cols).agg(
        total("orders").alias("nb_commandes"),
        total("delivered").alias("nb_livrees"),
        total("returns").alias("nb_retours"),
        total("orders", delivery_days < 0).alias("n_backdated"),
        total("timed").alias("n_timed"),
        safe_divide(F.sum(delivery_days * col("timed")), F.sum("timed")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def payment_status_mix(star: StarSchema) -> DataFrame:
    """Aggregate monthly revenue by payment method, broken down by order status."""
    month_cols = ["annee", "mois"]
    payment_totals = (
        star.dated(star.orders)
        .groupBy(*month_cols, "mode_paiement")
        .agg(
            count("*").alias("nb_commandes"),
            sum_money("montant_ligne").alias("chiffre_affaires"),
            *[
                sum_money(
                    "montant_ligne", col("statut_commande").isin(*statuses)
                ).alias(name)
                for name, statuses in STATUS_REVENUE.items()
            ],
        )
    )
    monthly_orders = F.sum("nb_commandes").over(Window.partitionBy(*month_cols))
    return payment_totals.withColumn(
        "order_share", safe_divide(col("nb_commandes"), monthly_orders)
    )
