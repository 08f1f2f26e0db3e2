"""Approximate aggregates computed from small, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from starsouk.model.star import StarSchema
from starsouk.storage.table import Table

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_LG_CONFIG_K = 14
GRAINS = ("month", "quarter", "year")

BASKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    {
        "month": "date",
        "region_admin": "string",
        "nb_commandes": "bigint",
        "customers": "binary",
    },
)


def customer_sketches(star: StarSchema) -> DataFrame:
    """Compute the order count and a HyperLogLog customer sketch per month and delivery region."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id_client"), SKETCH_LG_CONFIG_K)
    return (
        star.placed(star.dated(star.located_orders), keep_unknown=True)
        .groupBy(trunc("date_complete", "month").alias("month"), "region_admin")
        .agg(count("*").alias("nb_commandes"), sketch.alias("customers"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`customer_sketches` by month, quarter and year, per region and overall."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("month", grain).alias("period_start"))
        for grain in GRAINS
    ]
    period_cols = ["grain", "period_start"]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupingSets(
            [[*period_cols, "region_admin"], period_cols], *period_cols, "region_admin"
        )
        .agg(
            F.sum("nb_commandes").alias("nb_commandes"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_clients"),
        )
    )


def basket_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per month and category."""
    quantiles = percentile_approx(
        "montant_ligne", list(BASKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.enrich(star.dated(star.orders), star.products, "id_produit", "inner")
        .groupBy("annee", "mois", "categorie")
        .agg(
            count("*").alias("nb_commandes"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(BASKET_QUANTILES)
            ],
        )
    )
