"""Imputation of missing list prices in the product catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, exp, isnull, lit, log, when

from starsouk.learning.features import fit_linear, with_key_effects
from starsouk.storage.scratch import materialize


def estimate_prices(products: DataFrame, holdout_start: date) -> DataFrame:
    """Estimate prices for unpriced products and a holdout set listed since ``holdout_start``.

    Log price is modelled as additive category, subcategory and brand effects, trained on all other
    priced products. Estimates are null if there is no training data.
    """
    is_priced = col("prix_catalogue") > 0
    status = when(col("prix_manquant") == 1, "missing").when(
        is_priced & (col("date_creation") >= holdout_start), "held_out"
    )
    catalogue = materialize(
        products.select(
            "id_produit",
            status.alias("price_status"),
            "prix_catalogue",
            "categorie",
            concat_ws(" / ", "categorie", "sous_categorie").alias("shelf"),
            "marque",
        )
    )
    train_df = catalogue.filter(is_priced & isnull("price_status")).withColumns(
        {"label": log("prix_catalogue"), "weight": lit(1)}
    )

    model = fit_linear(
        LinearRegression, train_df, ["categorie", "shelf"], solver="l-bfgs"
    )
    inference_df = catalogue.filter("price_status IS NOT NULL")
    if model:
        scored_df = with_key_effects(
            model, train_df, inference_df, "marque", row_id="id_produit"
        )
    else:
        scored_df = inference_df.withColumn("prediction", lit(None))
    return scored_df.select(
        "id_produit",
        "price_status",
        "prix_catalogue",
        exp("prediction").alias("estimated_price"),
    )
