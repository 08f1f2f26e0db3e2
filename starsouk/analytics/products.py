"""Sales reports by product, subcategory and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from starsouk.functions.measures import sum_money, percent, safe_divide
from starsouk.model.star import StarSchema
from starsouk.operators.cooccurrence import cooccurrence
from starsouk.operators.frames import alias_columns
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.numbering import with_running_total, number_rows
from starsouk.operators.ranking import top_n_per_key
from starsouk.schema import DELIVERED
from starsouk.storage.scratch import materialize

TOP_PRODUCTS = 5

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold
# exceeds the combined share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def _filter_delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(col("statut_commande") == DELIVERED)


def top_products_by_region(star: StarSchema, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by delivered revenue per region and quarter, with revenue share."""
    group_cols = ["region_admin", "annee", "trimestre"]
    measures = {
        "total_quantite": F.sum("quantite"),
        "chiffre_affaires": sum_money("montant_ligne"),
    }
    sales = materialize(
        star.placed(star.dated(_filter_delivered(star.located_orders)))
        .groupBy(*group_cols, "id_produit")
        .agg(*alias_columns(measures))
        .join(star.products.select("id_produit", "nom_produit"), "id_produit")
    )
    totals = sales.groupBy(*group_cols).agg(F.sum("chiffre_affaires").alias("total"))
    order_by = [desc("chiffre_affaires"), "id_produit"]
    share = safe_divide(col("chiffre_affaires"), col("total")).alias("revenue_share")
    return (
        top_n_per_key(sales, group_cols, order_by, limit, "product_rank")
        .join(totals, group_cols)
        .select(
            *group_cols, "product_rank", "id_produit", "nom_produit", *measures, share
        )
    )


def product_abc_classes(star: StarSchema) -> DataFrame:
    """Rank all products by delivered revenue and assign ABC classes."""
    sales = (
        _filter_delivered(star.orders)
        .groupBy("id_produit")
        .agg(sum_money("montant_ligne").alias("chiffre_affaires"))
    )
    catalogue = star.products.select("id_produit", "actif").join(
        sales, "id_produit", "left"
    )
    ranked = with_running_total(
        catalogue.fillna(0),
        [desc("chiffre_affaires"), "id_produit"],
        "chiffre_affaires",
    )
    running_total = col("running_total")
    grand_total = col("grand_total")
    preceding_total = running_total - col("chiffre_affaires")
    class_cases = [
        when(preceding_total * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        *catalogue.columns,
        col("row_number").alias("product_rank"),
        safe_divide(running_total, grand_total).alias("cumulative_share"),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )


def supplier_scorecard(star: StarSchema) -> DataFrame:
    """Compute products sold, revenue, returns and paid-to-list price ratio per supplier and year."""
    product_sales = (
        star.dated(star.orders)
        .groupBy("id_produit", "annee")
        .agg(
            count("*").alias("orders"),
            F.sum("a_retour").alias("returns"),
            F.sum("quantite").alias("units"),
            F.sum("montant_ligne").alias("revenue"),
            F.sum(col("quantite") * col("prix_unitaire")).alias("paid"),
        )
    )
    has_list_price = col("prix_catalogue") > 0
    paid_amount = F.sum(when(has_list_price, col("paid")))
    list_amount = F.sum(when(has_list_price, col("units") * col("prix_catalogue")))
    return (
        product_sales.join(star.products, "id_produit")
        .groupBy("fournisseur", "annee")
        .agg(
            count("*").alias("products_sold"),
            F.sum("orders").alias("nb_commandes"),
            sum_money("revenue").alias("chiffre_affaires"),
            sum_money("revenue", ~col("actif")).alias("inactive_revenue"),
            percent(F.sum("returns"), F.sum("orders")).alias("taux_retour_pct"),
            safe_divide(paid_amount, list_amount).alias("price_ratio"),
        )
    )


def subcategory_affinity(star: StarSchema) -> DataFrame:
    """Compute the shared buyer count and lift for each subcategory pair with buyers in common.

    Subcategories are keyed by category and subcategory name. Only delivered orders are included.
    """
    key_cols = ["categorie", "sous_categorie"]
    categorized = star.products.filter("categorie != '' AND sous_categorie != ''")
    subcategories = number_rows(
        categorized.select(*key_cols).distinct(), key_cols, "shelf_no"
    )
    product_lookup = categorized.join(
        broadcast_if_small(subcategories), key_cols
    ).select("id_produit", "shelf_no")
    orders = _filter_delivered(star.orders).filter("id_client != ''")
    purchases = materialize(
        star.enrich(orders, product_lookup, "id_produit", "inner").select(
            "id_client", "shelf_no"
        )
    )
    total_buyers = purchases.select("id_client").distinct().count()
    pair_counts = materialize(cooccurrence(purchases, "id_client", "shelf_no"))
    buyer_counts = subcategories.join(
        pair_counts.filter("item_a = item_b").selectExpr(
            "item_a AS shelf_no", "n_groups"
        ),
        "shelf_no",
    )

    def alias_buyer_counts(suffix: str) -> DataFrame:
        return buyer_counts.toDF(
            *[f"{name}_{suffix}" for name in ("item", *key_cols, "buyers")]
        )

    marginal_product = col("buyers_a").cast("double") * col("buyers_b")
    return (
        pair_counts.filter("item_a < item_b")
        .join(alias_buyer_counts("a"), "item_a")
        .join(alias_buyer_counts("b"), "item_b")
        .select(
            *[f"{name}_{suffix}" for suffix in "ab" for name in key_cols],
            "buyers_a",
            "buyers_b",
            col("n_groups").alias("buyers_both"),
            safe_divide(
                col("n_groups").cast("double") * total_buyers, marginal_product
            ).alias("lift"),
        )
    )
