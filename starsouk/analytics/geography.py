"""Sales reports by geography."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    make_date,
    map_from_entries,
    map_keys,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from starsouk.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_money,
    or_zero,
    percent,
    safe_divide,
    total,
)
from starsouk.model.marts import sales_by_region
from starsouk.model.star import StarSchema
from starsouk.operators.frames import alias_columns, union_all
from starsouk.operators.joins import broadcast_if_small

# Drill-down levels, from finest to coarsest.
GEO_LEVELS = ("city", "province", "region", "total")


def geography_rollup(star: StarSchema) -> DataFrame:
    """Roll up yearly orders, customers, revenue and returns by city, province, region and overall.

    At each level, a customer is counted only in the first of their cities within a group. This
    makes exact distinct counts additive, so the rollup runs on city totals instead of expanding
    every order once per level.
    """
    geo_cols = ["region_admin", "province", "nom_ville_standard"]
    grouping_sets = [
        ["annee", *geo_cols[:depth]] for depth in range(len(geo_cols), -1, -1)
    ]
    customer_city_sales = (
        star.dated(star.located_orders)
        .groupBy("id_client", "annee", "id_region")
        .agg(
            count("*").alias("orders"),
            F.sum("montant_ligne").alias("revenue"),
            F.sum("a_retour").alias("returns"),
        )
    )
    customer_window = Window.partitionBy("id_client", "annee").orderBy(*geo_cols)
    first_row_flags = {
        f"first_in_{level}": (
            ~group_key.eqNullSafe(lag(group_key).over(customer_window))
        ).cast("int")
        for level, group_key in zip(GEO_LEVELS, map(struct, grouping_sets))
    }
    level_index = bit_count(grouping_id())
    measures = {
        "nb_commandes": F.sum("orders"),
        "nb_clients_actifs": get(array(*map(F.sum, first_row_flags)), level_index),
        "chiffre_affaires": sum_money("revenue"),
        "taux_retour_pct": percent(F.sum("returns"), F.sum("orders")),
    }
    return (
        star.placed(customer_city_sales, keep_unknown=True)
        .withColumns(first_row_flags)
        .groupBy("annee", *geo_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("orders", "revenue", "returns", *first_row_flags)
            ]
        )
        .groupingSets(grouping_sets, "annee", *geo_cols)
        .agg(
            get(lit(list(GEO_LEVELS)), level_index).alias("geo_level"),
            *alias_columns(measures),
        )
        .select("annee", "geo_level", *geo_cols, *measures)
    )


def regional_revenue_trend(star: StarSchema) -> DataFrame:
    """Compute regional revenue, MoM and YoY growth and YTD revenue for every month the mart spans."""
    revenue = col("chiffre_affaires")
    revenue_series = (
        sales_by_region(star)
        .groupBy("region_admin", make_date("annee", "mois", lit(1)).alias("month"))
        .agg(sum_money("chiffre_affaires").alias("revenue"))
        .groupBy("region_admin")
        .agg(
            map_from_entries(collect_list(struct("month", "revenue"))).alias("by_month")
        )
    )
    # The unpartitioned window is safe: one row per region, with at most one map entry per month.
    global_window = Window.partitionBy()
    months = map_keys("by_month")
    month_range = sequence(
        F.min(array_min(months)).over(global_window),
        F.max(array_max(months)).over(global_window),
        expr("INTERVAL 1 MONTH"),
    )
    gap_filled = (
        revenue_series.withColumn("span", month_range)
        .withColumn("month", explode("span"))
        .withColumn("chiffre_affaires", or_zero(try_element_at("by_month", "month")))
    )

    region_window = Window.partitionBy("region_admin").orderBy("month")
    ytd_window = Window.partitionBy("region_admin", year("month")).orderBy("month")

    def growth_rate(lag_months: int) -> Column:
        return safe_divide(revenue, lag(revenue, lag_months).over(region_window)) - 1

    return gap_filled.select(
        "region_admin",
        year("month").cast("smallint").alias("annee"),
        month("month").cast("smallint").alias("mois"),
        revenue,
        growth_rate(1).alias("mom_growth"),
        growth_rate(12).alias("yoy_growth"),
        F.sum(revenue).over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("ytd_revenue"),
    )


def city_market_penetration(star: StarSchema) -> DataFrame:
    """Compare each city's customers, orders and revenue with its population.

    ``resident_orders`` counts orders delivered to the customer's home city.
    """
    cities = star.regions.select("id_region", "nom_ville_standard", "population")
    residents = star.located_customers.select("id_client", "ville").join(
        broadcast_if_small(cities), col("ville") == col("nom_ville_standard")
    )
    orders = star.located_orders.select("id_region", "id_client", "montant_ligne")
    is_resident = (col("id_client") != "") & (col("residents") > 0)
    city_totals = (
        union_all([residents, orders])
        .groupBy("id_region", "id_client")
        .agg(
            count("ville").alias("residents"),
            count("montant_ligne").alias("orders"),
            F.sum("montant_ligne").alias("revenue"),
        )
        .groupBy("id_region")
        .agg(
            total("residents").alias("nb_clients"),
            total("orders").alias("nb_commandes"),
            total("orders", is_resident).alias("resident_orders"),
            sum_money("revenue").alias("chiffre_affaires"),
        )
    )
    population = when(col("population") > 0, col("population"))
    return (
        cities.join(city_totals, "id_region", "left")
        .fillna(0)
        .withColumns(
            {
                "clients_per_1000": safe_divide(col("nb_clients") * 1000, population),
                "revenue_per_head": safe_divide(col("chiffre_affaires"), population),
            }
        )
    )
