"""The three dashboard marts.

Revenue includes orders of every status, even cancelled and returned ones. A month that falls partly
in Ramadan produces two rows. Every loader keeps order ids unique, so row counts equal order counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from starsouk.functions.measures import sum_money, percent, safe_divide
from starsouk.model.star import StarSchema
from starsouk.schema import CATEGORY_MART, MONTHLY_MART, REGION_MART
from starsouk.storage.table import Table

MONTH_COLUMNS = ("annee", "mois", "nom_mois", "trimestre", "est_ramadan")


def finalize_mart(totals: DataFrame, mart: Table) -> DataFrame:
    """Add average order value and return rate to additive totals and conform to the mart schema."""
    order_count = col("nb_commandes")
    ratios = {
        "panier_moyen": safe_divide(col("chiffre_affaires"), order_count),
        "taux_retour_pct": percent(col("nb_retours"), order_count),
    }
    return mart.conform(totals.withColumns(ratios))


def sales_by_region(star: StarSchema) -> DataFrame:
    """Aggregate orders, revenue and returns by delivery city and month, for known cities only."""
    totals = (
        star.dated(star.located_orders)
        .groupBy("id_region", *MONTH_COLUMNS)
        .agg(
            count("*").alias("nb_commandes"),
            sum_money("montant_ligne").alias("chiffre_affaires"),
            F.sum("quantite").alias("total_articles"),
            F.sum("a_retour").alias("nb_retours"),
        )
    )
    return finalize_mart(star.placed(totals), REGION_MART)


def category_performance(star: StarSchema) -> DataFrame:
    """Aggregate units, revenue and returns by subcategory, brand, price band and month.

    Unknown products are excluded. Orders are pre-aggregated by product and month so that
    best-selling products do not skew the join.
    """
    month_cols = ("annee", "mois", "est_ramadan")
    per_product = (
        star.dated(star.orders)
        .groupBy("id_produit", *month_cols)
        .agg(
            count("*").alias("nb_commandes"),
            F.sum("quantite").alias("total_quantite"),
            F.sum("montant_ligne").alias("chiffre_affaires"),
            F.sum("a_retour").alias("nb_retours"),
        )
    )
    measures = ("nb_commandes", "total_quantite", "chiffre_affaires", "nb_retours")
    totals = (
        per_product.join(star.products, "id_produit")
        .groupBy("categorie", "sous_categorie", "marque", "tranche_prix", *month_cols)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return finalize_mart(totals, CATEGORY_MART)


def monthly_performance(star: StarSchema) -> DataFrame:
    """Aggregate orders, active customers (exact distinct count), revenue and returns by month."""
    totals = (
        star.dated(star.orders)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("nb_commandes"),
            count_distinct("id_client").alias("nb_clients_actifs"),
            sum_money("montant_ligne").alias("chiffre_affaires"),
            F.sum("a_retour").alias("nb_retours"),
        )
    )
    return finalize_mart(totals, MONTHLY_MART)


MART_DEFINITIONS: dict[Table, Callable[[StarSchema], DataFrame]] = {
    REGION_MART: sales_by_region,
    CATEGORY_MART: category_performance,
    MONTHLY_MART: monthly_performance,
}
