"""Denormalized extracts for dashboards and spreadsheets that cannot join the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starsouk.functions.measures import sum_money
from starsouk.model.star import StarSchema

ORDER_DETAIL_COLUMNS = {
    "order": ("id_commande", "statut_commande", "mode_paiement", "id_livreur"),
    "day": ("date_complete", "semaine", "nom_jour", "est_weekend", "est_ramadan"),
    "place": ("ville_livraison", "region_admin", "zone_geo"),
    "product": ("id_produit", "nom_produit", "categorie", "marque", "tranche_prix"),
    "customer": ("id_client", "sexe", "age", "canal_acquisition"),
    "measures": ("quantite", "prix_unitaire", "montant_ligne", "a_retour"),
}


def order_details(star: StarSchema) -> DataFrame:
    """Return one row per order in the calendar range, joined to all four dimensions.

    Orders with an unmatched product or customer are kept with null attributes, so revenue
    reconciles with the monthly mart.
    """
    # Shuffle hash joins avoid sorting the orders twice. Join products, dates and regions last to
    # keep their columns out of the order-level shuffles.
    orders = star.enrich(
        star.whole_orders, star.accounts.hint("shuffle_hash"), "id_client"
    )
    orders = star.enrich(orders, star.products.hint("shuffle_hash"), "id_produit")
    orders = star.placed(star.dated(orders), keep_unknown=True)
    return orders.select(
        *[name for group in ORDER_DETAIL_COLUMNS.values() for name in group]
    )


def daily_sales(star: StarSchema) -> DataFrame:
    """Return the date dimension with daily sales totals, zero-filled for days without orders."""
    sales = star.orders.groupBy("id_temps").agg(
        count("*").alias("nb_commandes"),
        count_distinct("id_client").alias("nb_clients_actifs"),
        F.sum("quantite").alias("total_articles"),
        sum_money("montant_ligne").alias("chiffre_affaires"),
        F.sum("a_retour").alias("nb_retours"),
    )
    return star.calendar.join(sales, "id_temps", "left").fillna(0)
