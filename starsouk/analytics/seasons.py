"""Seasonal sales reports for Ramadan and retailer-defined sales periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    size,
)

from starsouk.functions.dates import date_key
from starsouk.functions.measures import sum_money, safe_divide
from starsouk.model.star import StarSchema
from starsouk.operators.frames import evaluate_once
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.skew import broadcast_or_salted_join
from starsouk.schema import CALENDAR_END, CALENDAR_START


def ramadan_uplift(star: StarSchema) -> DataFrame:
    """Compare each category's average daily revenue during Ramadan with the rest of that year."""
    in_ramadan = col("est_ramadan") == 1
    day_counts = (
        star.calendar.groupBy("annee")
        .agg(
            count_if(in_ramadan).alias("ramadan"), count_if(~in_ramadan).alias("other")
        )
        .filter("ramadan > 0")
    )
    revenue = (
        star.dated(star.orders)
        .groupBy("id_produit", "annee", "est_ramadan")
        .agg(F.sum("montant_ligne").alias("revenue"))
        .join(star.products, "id_produit")
        .groupBy("annee", "categorie")
        .agg(
            sum_money("revenue", in_ramadan).alias("ramadan_revenue"),
            sum_money("revenue", ~in_ramadan).alias("other_revenue"),
        )
    )
    return (
        revenue.join(broadcast_if_small(day_counts), "annee")
        .withColumn(
            "ramadan_daily", safe_divide(col("ramadan_revenue"), col("ramadan"))
        )
        .withColumn("other_daily", safe_divide(col("other_revenue"), col("other")))
        .withColumn("uplift", safe_divide(col("ramadan_daily"), col("other_daily")))
        .drop("ramadan", "other")
    )


def _year_bucket(key_col: str) -> str:
    # Clamp out-of-range years to one bucket before the calendar range and one after it.
    return f"least(greatest({key_col} div 10000, {CALENDAR_START.year - 1}), {CALENDAR_END.year + 1})"


def season_period_sales(star: StarSchema, periods: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue per period, plus revenue exclusive to that period.

    Period bounds are inclusive, and periods may overlap or be open-ended. A period with no start
    date or with reversed bounds matches no orders. The range join is bucketed by year, so each
    order is only compared with periods that overlap its year.
    """
    intervals = periods.select(
        "period_id",
        date_key("date_debut").alias("first"),
        date_key(coalesce("date_fin", lit(date.max))).alias("last"),
    ).filter("first <= last")
    intervals_by_year = (
        intervals.selectExpr(
            "struct(*) AS span",
            f"explode(sequence({_year_bucket('first')}, {_year_bucket('last')})) AS year",
        )
        .groupBy("year")
        .agg(collect_list("span").alias("spans"))
    )
    orders = star.orders.withColumn("year", expr(_year_bucket("id_temps")))
    matching_periods = F.filter(
        "spans", lambda period: col("id_temps").between(period.first, period.last)
    )
    joined = broadcast_or_salted_join(
        orders,
        intervals_by_year,
        "year",
        row_id="id_commande",
        how="inner",
        sized_by=periods,
    )
    totals = (
        evaluate_once(joined, hits=matching_periods)
        .withColumn("period_id", explode("hits.period_id"))
        .groupBy("period_id")
        .agg(
            count("*").alias("nb_commandes"),
            count_distinct("id_client").alias("nb_clients_actifs"),
            sum_money("montant_ligne").alias("chiffre_affaires"),
            sum_money("montant_ligne", size("hits") == 1).alias("exclusive_revenue"),
        )
    )
    return (
        periods.select("period_id", "libelle")
        .join(totals, "period_id", "left")
        .fillna(0)
    )
