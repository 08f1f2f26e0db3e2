"""Incrementally update an existing warehouse with newly delivered data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnotnull, lit, sha2

from starsouk import schema
from starsouk.cleaning.cities import Gazetteer
from starsouk.logs import log_counts
from starsouk.operators.frames import union_all
from starsouk.operators.joins import filter_by_keys
from starsouk.plans.customers import get_extract_date, merge_customer_updates
from starsouk.plans.marts import refresh_marts
from starsouk.plans.orders import append_order_files
from starsouk.plans.products import upsert_catalog
from starsouk.session import run_concurrently
from starsouk.settings import DEFAULTS, Settings
from starsouk.storage.scratch import materialize, staging
from starsouk.storage.warehouse import Warehouse

_CHANNEL = "update"


def _get_finished_runs(warehouse: Warehouse) -> list[int]:
    label_parts = (
        label.partition("-") for label in warehouse.labels(schema.FACT_ORDERS)
    )
    return [int(run_no) for channel, _, run_no in label_parts if channel == _CHANNEL]


def _claim_files(
    warehouse: Warehouse, run_no: int, **feeds: DataFrame
) -> list[DataFrame]:
    """Claim and return, for each feed, the files that no finished run has processed.

    Claims are persisted first, so a retry processes the same files even if more have arrived.
    """
    file_name = coalesce("path", col("file_id").cast("string"))
    incoming_df = union_all(
        files_df.withColumn("feed", lit(feed)) for feed, files_df in feeds.items()
    )
    incoming_df = incoming_df.withColumn(
        "digest", sha2(concat_ws("\n", "feed", file_name, "content"), 256)
    )
    is_finished = col("run_no").isin(_get_finished_runs(warehouse))
    processed_df = filter_by_keys(
        warehouse.read(schema.CLAIMED_FILES).filter(is_finished), incoming_df, "digest"
    )
    new_digests_df = incoming_df.select("digest").subtract(
        processed_df.select("digest")
    )
    warehouse.append(
        schema.CLAIMED_FILES,
        new_digests_df.withColumn("run_no", lit(run_no)),
        f"run-{run_no}",
    )

    claimed_df = warehouse.read(schema.CLAIMED_FILES).filter(col("run_no") == run_no)
    file_status_df = materialize(incoming_df.join(claimed_df, "digest", "left"))
    outcome = expr("feed || IF(run_no IS NULL, ' skipped', ' taken')")
    log_counts("delivered files", file_status_df.groupBy(outcome).count())
    return [
        file_status_df.filter((col("feed") == feed) & isnotnull("run_no"))
        for feed in feeds
    ]


@staging()
def update_warehouse(
    warehouse: Warehouse,
    customer_updates_df: DataFrame,
    catalog_files_df: DataFrame,
    order_files_df: DataFrame,
    gazetteer: Gazetteer,
    run_no: int,
    settings: Settings = DEFAULTS,
) -> dict[str, str]:
    """Merge customers and products, append orders, refresh the marts and return their statuses.

    The feeds may contain the full delivery history; data processed by earlier runs is skipped.
    A failed load raises and can be resumed with the same ``run_no``. A failed refresh only warns.
    """
    warehouse.require(*schema.STAR_TABLES)
    label = f"{_CHANNEL}-{run_no}"
    if not warehouse.skips(schema.FACT_ORDERS, label):
        claimed_catalog_df, claimed_orders_df = _claim_files(
            warehouse, run_no, products=catalog_files_df, orders=order_files_df
        )
        extract_date = get_extract_date(warehouse)
        merge = partial(
            merge_customer_updates,
            warehouse,
            customer_updates_df,
            gazetteer,
            extract_date,
        )
        upsert = partial(upsert_catalog, warehouse, claimed_catalog_df)
        run_concurrently(
            warehouse.spark, [partial(job, label, settings) for job in (merge, upsert)]
        )
        append_order_files(warehouse, claimed_orders_df, gazetteer, run_no, _CHANNEL)
    return refresh_marts(warehouse, label=label)
