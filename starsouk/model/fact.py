"""The order fact table.

It references customers and products by their source ids, which may have no match in the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from starsouk.cleaning import orders
from starsouk.cleaning.cities import Gazetteer
from starsouk.functions.dates import date_key
from starsouk.operators.frames import alias_columns, aggregate_counters
from starsouk.operators.numbering import number_range_partitions
from starsouk.schema import DELIVERY_METADATA, FACT_ORDERS, ORDER_FIELDS
from starsouk.storage.scratch import Stage, materialize


def with_fact_columns(validated: DataFrame) -> DataFrame:
    """Derive and cast the fact columns for validated rows, except the city and surrogate key.

    Quantity and price are rounded half up; the amount is computed from their unrounded values.
    """
    types = FACT_ORDERS.columns
    return (
        orders.with_clean_values(validated)
        .withColumns(
            {
                "id_temps": date_key("order_date"),
                "quantite": F.round("quantite").try_cast(types["quantite"]),
                "prix_unitaire": col("prix_unitaire").try_cast(types["prix_unitaire"]),
                "montant_ligne": col("montant_ligne").try_cast(types["montant_ligne"]),
            }
        )
        .withColumnRenamed("statut", "statut_commande")
    )


def get_accepted_orders(raw: DataFrame, wide: bool = False) -> DataFrame:
    """Return a raw feed's valid, deduplicated orders with :func:`with_fact_columns` applied."""
    return with_fact_columns(
        orders.deduplicate_and_validate(raw, wide).filter("reason IS NULL")
    )


@dataclass(frozen=True)
class StagedOrders:
    """A batch of cleaned orders with surrogate keys, ready to be written."""

    facts: DataFrame
    rejects: DataFrame
    audit: DataFrame


def stage_orders(
    raw: DataFrame,
    gazetteer: Gazetteer,
    seen_ids: DataFrame | None = None,
    last_key: int = 0,
    stage: Stage | None = None,
) -> StagedOrders:
    """Clean raw orders once and split them into fact rows, rejects and per-rule audit counts.

    ``id_fait`` continues from ``last_key`` in ``line_no`` order, without gaps. Ids in
    ``seen_ids`` arrived in earlier loads and count as duplicates. ``stage`` materializes the
    cleaned rows, by default in a scratch table.
    """
    is_rejected = col("reason").isNotNull()
    raw_record = struct(*ORDER_FIELDS, *alias_columns(orders.rejection_details()))
    metadata_cols = [
        "line_no",
        "reason",
        *(name for name in DELIVERY_METADATA if name in raw.columns),
    ]
    fact_cols = [
        name for name in FACT_ORDERS.columns if name not in ("id_fait", "id_region")
    ]

    partitioned = orders.mark_duplicates_range_partitioned(raw, seen_ids)
    validated = orders.apply_validation_rules(partitioned).withColumn(
        "raw", when(is_rejected, raw_record)
    )
    projected = with_fact_columns(validated).select(*metadata_cols, *fact_cols, "raw")
    accepted_first = [
        when(~is_rejected, col("line_no")).asc_nulls_last(),
        "id_commande",
    ]
    stage = stage or partial(materialize, dense=True)
    staged = number_range_partitions(
        projected, accepted_first, "id_fait", ~is_rejected, last_key, stage
    )

    counters = {
        **orders.order_audit_metrics(status="statut_commande"),
        "out_of_range": count_if(col("reason") == orders.OUT_OF_RANGE),
    }
    return StagedOrders(
        facts=gazetteer.locate(
            staged.filter(~is_rejected).drop("reason", "raw"), "ville_livraison"
        ),
        rejects=staged.filter(is_rejected).select(*metadata_cols, "raw.*"),
        audit=aggregate_counters(staged, counters, "rule", "n_rows"),
    )
