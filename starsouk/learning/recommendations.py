"""Product recommendations based on customer category affinity and product popularity.

A product's score is its share of its category's purchases times the number of products that the
customer bought in that category, plus :data:`PRIOR_PURCHASES` times its share of all purchases.
Within a category, and across categories a customer never bought from, rank depends only on
popularity. The exact top N can therefore be found by scoring only the top entries of the global
best-seller list and of the lists for the customer's categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    struct,
    when,
)

from starsouk.model.star import StarSchema
from starsouk.operators.frames import union_all
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.numbering import number_rows
from starsouk.operators.ranking import top_n_per_key
from starsouk.operators.skew import salted_join
from starsouk.schema import DELIVERED
from starsouk.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10
PRIOR_PURCHASES = 4
PAGE_SIZE = 32

_GLOBAL_LIST_KEY = "*"
_PRODUCT_LISTS_EXPR = (
    f"explode(array('{_GLOBAL_LIST_KEY}', concat_ws(':', 'in', categorie))) AS list"
)


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Assign global row numbers across all best-seller lists, active products first in each."""
    popularity = purchases.groupBy("id_produit", "categorie", "actif").agg(
        count("*").alias("buyers")
    )
    order_by = ["list", desc_nulls_last("actif"), desc("buyers"), "id_produit"]
    return number_rows(
        popularity.selectExpr("*", _PRODUCT_LISTS_EXPR), order_by, "position"
    )


def _select_candidate_pages(
    purchases: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Select enough pages per customer and list to cover ``top_n`` unpurchased products."""
    active_position = when(col("actif"), col("position"))
    list_stats = materialize(
        ranking.groupBy("list").agg(
            F.min(active_position).alias("first"),
            F.max(active_position).alias("last"),
            F.sum("buyers").alias("purchases"),
        )
    )
    total_purchases = list_stats.agg(F.max("purchases")).first()[0] or 1
    affinity = when(col("list") == _GLOBAL_LIST_KEY, 0).otherwise(
        expr("count / purchases")
    )
    return materialize(
        purchases.selectExpr("id_client", _PRODUCT_LISTS_EXPR)
        .groupBy("id_client", "list")
        .count()
        .join(broadcast_if_small(list_stats), "list")
        .select(
            "id_client",
            (affinity + PRIOR_PURCHASES / total_purchases).alias("weight"),
            "first",
            expr(f"least(last, first + count + {top_n - 1})").alias("last"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(first div {PAGE_SIZE}, last div {PAGE_SIZE})) AS page",
        )
    )


def recommend_products(
    star: StarSchema, cutoff: date, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend active, unpurchased products to customers with a delivered order before cutoff."""
    is_training_order = (col("statut_commande") == DELIVERED) & (
        col("date_complete") < cutoff
    )
    orders = star.dated(star.orders).filter(
        is_training_order & (col("id_client") != "")
    )
    purchases = materialize(
        star.enrich(orders, star.products, "id_produit", "inner")
        .select("id_client", "id_produit", "categorie", "actif")
        .distinct()
    )
    ranking = _rank_best_sellers(purchases)
    pages = ranking.groupBy(expr(f"position div {PAGE_SIZE}").alias("page")).agg(
        collect_list(struct("position", "id_produit", "buyers")).alias("entries")
    )
    candidates = (
        salted_join(
            _select_candidate_pages(purchases, ranking, top_n),
            pages,
            "page",
            row_id="id_client",
        )
        .select("id_client", "weight", "first", "last", inline("entries"))
        .filter("position BETWEEN first AND last")
        .selectExpr("id_client", "id_produit", "weight * buyers AS score")
    )
    unpurchased = (
        union_all(
            [
                candidates,
                purchases.selectExpr("id_client", "id_produit", "true AS bought"),
            ]
        )
        .groupBy("id_client", "id_produit")
        .agg(F.max("score").alias("score"), F.max("bought").alias("bought"))
        .filter("bought IS NULL")
    )
    order_by = [desc("score"), "id_produit"]
    recommendations = top_n_per_key(
        unpurchased, ["id_client"], order_by, top_n, "product_rank"
    )
    return recommendations.select("id_client", "product_rank", "id_produit", "score")
