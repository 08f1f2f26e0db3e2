"""Order-level models for return risk and delivery time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)

from starsouk.functions.measures import or_zero
from starsouk.learning.features import fit_linear, stored, with_key_effects
from starsouk.model.star import StarSchema
from starsouk.operators.skew import find_hot_keys, with_group_totals
from starsouk.schema import DELIVERED, RETURNED
from starsouk.storage.scratch import materialize

# Pseudo-count for smoothing customer, product and brand return rates toward the base rate.
PRIOR_ORDERS = 20


def _with_target_encodings(
    orders: DataFrame, keys: tuple[str, ...], base_rate: float
) -> DataFrame:
    """Add ``<key>_record``: the log ratio of the key's smoothed return rate to the base rate.

    The encoding is leave-one-out: it uses only labelled orders and excludes each order's own label.
    """
    encoded_df = orders
    aggs = {"returns": F.sum("label"), "settled": count("label")}
    other_return_count = or_zero("returns") - or_zero("label")
    other_order_count = col("settled") - isnotnull("label").cast("int")
    smoothed_rate = (other_return_count + PRIOR_ORDERS * base_rate) / (
        other_order_count + PRIOR_ORDERS
    )
    for key in keys:
        hot_keys = find_hot_keys(orders, key)
        encoded_df = with_group_totals(
            encoded_df, key, aggs, row_id="id_commande", hot=hot_keys
        )
        encoded_df = encoded_df.withColumn(
            f"{key}_record", log(smoothed_rate / base_rate)
        ).drop(*aggs)
    return encoded_df.drop(*keys)


def predict_return_risk(star: StarSchema, cutoff: date) -> DataFrame:
    """Predict the return probability of each delivered or returned order from ``cutoff`` onward.

    A logistic regression is trained on earlier delivered and returned orders. It uses only features
    known at order time: product attributes, payment method, zone, and historical return rates by
    product, brand and customer.
    """
    categorical_cols = ["categorie", "tranche_prix", "mode_paiement", "zone_geo"]
    keys = ("id_client", "id_produit", "marque")
    completed_orders = star.located_orders.filter(
        col("statut_commande").isin(DELIVERED, RETURNED)
    )
    orders_with_geo = star.placed(star.dated(completed_orders), keep_unknown=True)
    label = when(col("date_complete") < cutoff, col("a_retour")).alias("label")
    orders = materialize(
        star.enrich(orders_with_geo, star.products, "id_produit").select(
            "id_commande",
            "a_retour",
            label,
            lit(1).alias("weight"),
            *keys,
            *categorical_cols,
        )
    )

    base_rate = orders.agg(avg("label")).first()[0] or 0.0
    if not 0 < base_rate < 1:
        scored_df, probability = orders, lit(base_rate)
    else:
        orders = materialize(_with_target_encodings(orders, keys, base_rate))
        encoded_cols = [f"{key}_record" for key in keys]
        model = fit_linear(
            LogisticRegression,
            orders.dropna(subset="label"),
            categorical_cols,
            encoded_cols,
        )
        scored_df = stored(model, orders.sparkSession).transform(orders)
        probability = vector_to_array(col("probability"))[1]
    return scored_df.filter("label IS NULL").select(
        "id_commande", "a_retour", probability.alias("p_return")
    )


def predict_delivery_delays(star: StarSchema, cutoff: date) -> DataFrame:
    """Return predicted and actual days to delivery for delivered orders from ``cutoff`` onward.

    Delivery time is modelled as additive zone, weekday and courier effects, fitted to the mean
    delivery time of each combination in earlier orders.
    """
    categorical_cols = ["zone_geo", "jour_semaine"]
    is_before_cutoff = col("date_complete") < cutoff
    deliveries = materialize(
        star.placed(star.dated(star.located_orders), keep_unknown=True)
        .withColumn("actual_days", datediff("date_livraison", "date_complete"))
        .select(
            "id_commande",
            "date_complete",
            "actual_days",
            "id_livreur",
            *categorical_cols,
        )
    ).filter("actual_days >= 0")
    train_df = materialize(
        deliveries.filter(is_before_cutoff)
        .groupBy("id_livreur", *categorical_cols)
        .agg(avg("actual_days").alias("label"), count("*").alias("weight"))
    )

    model = fit_linear(LinearRegression, train_df, categorical_cols, solver="l-bfgs")
    holdout_df = deliveries.filter(~is_before_cutoff)
    if model:
        scored_df = with_key_effects(
            model, train_df, holdout_df, "id_livreur", row_id="id_commande"
        )
    else:
        scored_df = holdout_df.withColumn("prediction", lit(0.0))
    return scored_df.select(
        "id_commande",
        "actual_days",
        greatest("prediction", lit(0.0)).alias("predicted_days"),
    )
