"""Load and maintain the product dimension table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starsouk.cleaning.products import clean_products, product_audit
from starsouk.logs import log_counts
from starsouk.model.dimensions import (
    product_dimension,
    product_rejection_reason,
    build_product_records,
)
from starsouk.operators.frames import union_all
from starsouk.operators.history import fill_surrogate_keys, build_scd1_upserts
from starsouk.operators.joins import filter_by_keys
from starsouk.plans.intake import ingest_files
from starsouk.schema import (
    DELIVERY_METADATA,
    DIM_PRODUCT,
    PRODUCT_ATTRIBUTES,
    REJECTED_PRODUCTS,
)
from starsouk.session import run_concurrently
from starsouk.settings import DEFAULTS, Settings
from starsouk.sources import feeds
from starsouk.sources.deliveries import explode_accepted_records
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import staging
from starsouk.storage.warehouse import Warehouse


def _get_rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("reason", product_rejection_reason()).filter(
        "reason IS NOT NULL"
    )


@staging()
def store_products(
    warehouse: Warehouse,
    raw_df: DataFrame,
    label: str = "full",
    settings: Settings = DEFAULTS,
) -> None:
    """Overwrite the dimension with a catalogue extract and quarantine invalid records."""
    dimension_df, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(product_dimension, raw_df, settings),
            partial(log_counts, "products", product_audit(clean_products(raw_df))),
            partial(
                warehouse.replace,
                REJECTED_PRODUCTS,
                _get_rejected_records(raw_df),
                label,
            ),
        ],
    )
    warehouse.replace(DIM_PRODUCT, dimension_df, label)


def load_products(warehouse: Warehouse, sources: Sources, label: str = "full") -> None:
    """Run :func:`store_products` on the product extract in ``sources``."""
    store_products(warehouse, sources.open(feeds.PRODUCTS), label, sources.settings)


def _build_product_upserts(
    warehouse: Warehouse, files: DataFrame, label: str, settings: Settings
) -> DataFrame:
    """Return the dimension rows to insert or update from delivered files, with surrogate keys.

    Invalid records are counted and quarantined.
    """
    records_df = explode_accepted_records(
        ingest_files(warehouse, "products", files, label)
    )
    reason_counts_df = records_df.groupBy(
        coalesce(product_rejection_reason(), lit("usable"))
    ).count()
    if log_counts(f"products of {label}", reason_counts_df).keys() - {"usable"}:
        warehouse.append(REJECTED_PRODUCTS, _get_rejected_records(records_df), label)
    upserts_df = build_scd1_upserts(
        stored=filter_by_keys(
            warehouse.read(DIM_PRODUCT, hidden=True), records_df, "id_produit"
        ),
        updates=build_product_records(records_df, settings),
        key="id_produit",
        stamp=list(DELIVERY_METADATA),
        attributes=list(PRODUCT_ATTRIBUTES),
        surrogate="sk_produit",
    )
    max_key = warehouse.highest_key(DIM_PRODUCT)
    return fill_surrogate_keys(upserts_df, "sk_produit", ["id_produit"], max_key)


@staging()
def upsert_catalog(
    warehouse: Warehouse, files: DataFrame, label: str, settings: Settings = DEFAULTS
) -> None:
    """Upsert the latest delivered record for each product (SCD Type 1).

    Each row stores its source record's delivery metadata, so an older file processed out of order
    cannot overwrite it. Surrogate keys are preserved and products are never deleted.
    """
    if not warehouse.skips(DIM_PRODUCT, label):
        warehouse.upsert(
            DIM_PRODUCT,
            _build_product_upserts(warehouse, files, label, settings),
            label,
        )


@staging()
def replace_catalog(
    warehouse: Warehouse, files: DataFrame, label: str, settings: Settings = DEFAULTS
) -> None:
    """Write a full catalogue snapshot with the delivered files applied, then swap it in."""
    upserts_df = _build_product_upserts(warehouse, files, label, settings)
    unchanged_df = warehouse.read(DIM_PRODUCT, hidden=True).join(
        upserts_df, "id_produit", "left_anti"
    )
    warehouse.rewrite(DIM_PRODUCT, union_all([unchanged_df, upserts_df]), label)
