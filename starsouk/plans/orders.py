"""Load and maintain the orders fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, when

from starsouk.cleaning import customers
from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.orders import DUPLICATE
from starsouk.logs import log_counts
from starsouk.model.calendar import is_in_warehouse_calendar
from starsouk.model.fact import StagedOrders, stage_orders
from starsouk.operators.joins import filter_by_keys
from starsouk.operators.numbering import number_rows
from starsouk.operators.skew import sparse_lookup_join
from starsouk.plans.intake import ingest_files
from starsouk.schema import DELIVERY_METADATA, FACT_ORDERS, REJECTED_ORDERS
from starsouk.sources import feeds
from starsouk.sources.deliveries import explode_accepted_records
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import Stage, materialize, staging
from starsouk.storage.warehouse import Warehouse


def stage_fact(sources: Sources, stage: Stage | None = None) -> StagedOrders:
    """Clean the full order feed and log row counts per rule, without writing to the warehouse."""
    staged = stage_orders(
        sources.open(feeds.ORDERS), Gazetteer.of(sources), stage=stage
    )
    log_counts("orders", staged.audit)
    return staged


def _with_period_partition(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Add the ``periode`` partition column: yyyyMM within the warehouse calendar, otherwise 0."""
    period = when(
        is_in_warehouse_calendar(warehouse), expr("id_temps div 100")
    ).otherwise(0)
    return fact_df.withColumn("periode", period)


def store_fact(warehouse: Warehouse, staged: StagedOrders, label: str) -> None:
    """Overwrite the fact table and the rejected orders table with the staged orders."""
    warehouse.replace(REJECTED_ORDERS, staged.rejects, label)
    warehouse.replace(
        FACT_ORDERS,
        _with_period_partition(warehouse, staged.facts),
        label,
        scanned=True,
    )


@staging()
def load_fact(warehouse: Warehouse, sources: Sources, label: str = "full") -> None:
    """Run a full load of the fact table from the order feed."""
    store_fact(warehouse, stage_fact(sources), label)


def _read_stored_ids(warehouse: Warehouse, without: str) -> DataFrame:
    # The first occurrence of every order ever received is in either the fact or the rejects table.
    fact_df, rejected_df = (
        warehouse.read(t, without=without) for t in (FACT_ORDERS, REJECTED_ORDERS)
    )
    first_occurrences_df = rejected_df.filter(col("reason") != DUPLICATE)
    return fact_df.select("id_commande").union(
        first_occurrences_df.select("id_commande")
    )


@staging()
def append_orders(
    warehouse: Warehouse,
    raw_df: DataFrame,
    gazetteer: Gazetteer,
    load_no: int,
    channel: str = "load",
    remembered: DataFrame | None = None,
) -> None:
    """Clean a batch of orders, deduplicate it by id against earlier loads and append it.

    ``channel`` and ``load_no`` identify the load. The fact table is written last, so rerunning
    completes an interrupted load and skips a completed one. A channel that tracks which of these
    ids it has already delivered can pass them as ``remembered`` to avoid scanning its own
    earlier loads.
    """
    label = f"{channel}-{load_no}"
    if warehouse.skips(FACT_ORDERS, label):
        return
    stored_ids_df = _read_stored_ids(
        warehouse, without=label if remembered is None else f"{channel}-*"
    )
    seen_ids_df = filter_by_keys(stored_ids_df, raw_df.fillna(""), "id_commande")
    if remembered is not None:
        seen_ids_df = seen_ids_df.union(remembered)

    staged = stage_orders(
        raw_df, gazetteer, seen_ids_df, warehouse.highest_key(FACT_ORDERS)
    )
    log_counts(f"orders of {label}", staged.audit)
    warehouse.append(REJECTED_ORDERS, staged.rejects, label)
    fact_df = _with_period_partition(warehouse, staged.facts).withColumn(
        "load_no", lit(load_no)
    )
    warehouse.append(FACT_ORDERS, fact_df, label, scanned=True)


@staging()
def append_order_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    gazetteer: Gazetteer,
    load_no: int,
    channel: str = "files",
) -> None:
    """Append records from delivered CSV files, ordered by arrival time, file and record number."""
    records_df = explode_accepted_records(
        ingest_files(warehouse, "orders", files_df, f"{channel}-{load_no}")
    )
    numbered_df = number_rows(records_df, list(DELIVERY_METADATA), "line_no")
    append_orders(warehouse, numbered_df, gazetteer, load_no, channel)


def find_merged_accounts(validated_df: DataFrame) -> DataFrame:
    """Return ``(id_client, new_id_client)`` for ids removed by deduplication on a valid email.

    A shared blank or malformed email does not imply the same person, so it yields no mapping.
    """
    valid_line_no = when(col("email_valide"), col("line_no"))
    return (
        customers.with_survivor_columns(validated_df)
        .groupBy("id_client")
        .agg(
            F.max("kept").alias("survives"),
            min_by("survivor_id_client", valid_line_no).alias("new_id_client"),
        )
        .filter("NOT survives AND id_client != '' AND new_id_client != ''")
        .drop("survives")
    )


def rekey_orders(warehouse: Warehouse, sources: Sources) -> None:
    """Rewrite the fact table so orders of deduplicated accounts reference the surviving customer.

    The original id is preserved in the hidden column ``old_id_client``.
    """
    warehouse.require(FACT_ORDERS)
    raw_df = sources.open(feeds.CUSTOMERS)
    validated_df = customers.validate_fields(raw_df, sources.run_date, sources.settings)
    fact_df = warehouse.read(FACT_ORDERS, hidden=True)
    is_rekeyed = col("new_id_client").isNotNull()
    corrections = {
        "old_id_client": coalesce("old_id_client", when(is_rekeyed, col("id_client"))),
        "id_client": coalesce("new_id_client", "id_client"),
    }
    with staging():
        id_mapping_df = materialize(find_merged_accounts(validated_df))
        joined_df = sparse_lookup_join(
            fact_df, id_mapping_df, "id_client", row_id="id_fait"
        )
        warehouse.rewrite(
            FACT_ORDERS, joined_df.withColumns(corrections), "rekeyed", scanned=True
        )
