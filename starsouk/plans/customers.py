"""Load and maintain the stored customer dimension."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.customers import (
    clean_updates,
    customer_audit,
    update_rejection_reason,
)
from starsouk.logs import log_counts
from starsouk.model.dimensions import (
    to_initial_changes,
    build_customer_dimension,
    build_customer_versions,
)
from starsouk.operators.frames import union_all
from starsouk.operators.history import fill_surrogate_keys
from starsouk.operators.joins import filter_by_keys
from starsouk.operators.ranking import first_per_key
from starsouk.schema import CUSTOMER_CHANGES, DIM_CUSTOMER
from starsouk.session import run_concurrently
from starsouk.settings import DEFAULTS, Settings
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.scratch import materialize, staging
from starsouk.storage.warehouse import Warehouse

_VERSION_KEY = ["id_client", "date_debut_validite"]


@staging()
def store_customers(
    warehouse: Warehouse,
    raw: DataFrame,
    gazetteer: Gazetteer,
    run_date: date,
    label: str = "full",
    settings: Settings = DEFAULTS,
) -> None:
    """Overwrite the dimension with an extract's customers as version 1 and reset the history."""
    dimension = build_customer_dimension(raw, gazetteer, run_date, settings)
    log_counts("customers", customer_audit(raw, dimension))
    if warehouse.exists(CUSTOMER_CHANGES):
        warehouse.replace(
            CUSTOMER_CHANGES, warehouse.read(CUSTOMER_CHANGES).limit(0), label
        )
    warehouse.replace(DIM_CUSTOMER, dimension, label)


def load_customers(warehouse: Warehouse, sources: Sources, label: str = "full") -> None:
    """Read the customer extract from ``sources`` and load it with :func:`store_customers`."""
    raw = sources.open(feeds.CUSTOMERS)
    gazetteer = Gazetteer.of(sources)
    store_customers(
        warehouse, raw, gazetteer, sources.run_date, label, sources.settings
    )


def _get_affected_ids(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Return the incoming customer IDs plus, on the first merge, IDs duplicated in the extract."""
    later_labels = warehouse.labels(DIM_CUSTOMER)[1:]
    if set(later_labels) & set(warehouse.labels(CUSTOMER_CHANGES)):
        return incoming
    key_counts = warehouse.read(DIM_CUSTOMER).groupBy(*_VERSION_KEY).count()
    return materialize(
        union_all([incoming, key_counts.filter("count > 1")]).select("id_client")
    )


@staging()
def merge_customer_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    gazetteer: Gazetteer,
    run_date: date,
    label: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge change records into the dimension, handling late, duplicate and out-of-order data.

    Records are appended to a change log, from which the affected customers' versions are rebuilt;
    other customers are not rewritten. A version keeps its surrogate key if its start date is
    unchanged. If the extract had several emails for one ID, history follows the first row
    loaded. ``run_date`` is the run date of the extract the dimension was loaded from.
    """
    if warehouse.skips(DIM_CUSTOMER, label):
        return
    status = coalesce(update_rejection_reason(run_date), lit("usable"))
    cleaned = clean_updates(updates, gazetteer, run_date, settings)
    latest = first_per_key(cleaned, ["id_client", "change_date"], [desc("update_id")])
    log_audit = partial(
        log_counts, f"customer updates of {label}", updates.groupBy(status).count()
    )
    incoming, _ = run_concurrently(
        warehouse.spark, [partial(materialize, latest), log_audit]
    )

    affected = _get_affected_ids(warehouse, incoming)
    dim_rows = filter_by_keys(warehouse.read(DIM_CUSTOMER), affected, "id_client")
    history = filter_by_keys(
        warehouse.read(CUSTOMER_CHANGES, without=label), affected, "id_client"
    )
    scans = (first_per_key(dim_rows, _VERSION_KEY, ["sk_client"]), history)
    stored, change_log = run_concurrently(
        warehouse.spark, [partial(materialize, df) for df in scans]
    )

    never_changed = stored.join(change_log, "id_client", "left_anti")
    baseline = to_initial_changes(never_changed, col("date_debut_validite"))
    new_changes = incoming.join(
        change_log, ["id_client", "change_date", "update_id"], "left_anti"
    )
    versions = build_customer_versions(
        union_all([change_log, baseline, incoming])
    ).join(stored.select(*_VERSION_KEY, "sk_client"), _VERSION_KEY, "left")
    max_surrogate_key = warehouse.highest_key(DIM_CUSTOMER)
    upserts, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                fill_surrogate_keys,
                versions,
                "sk_client",
                _VERSION_KEY,
                max_surrogate_key,
            ),
            partial(
                warehouse.append,
                CUSTOMER_CHANGES,
                baseline.unionByName(new_changes),
                label,
            ),
        ],
    )
    warehouse.upsert(DIM_CUSTOMER, upserts, label)


def get_extract_date(warehouse: Warehouse) -> date:
    """Return the run date of the extract the dimension was loaded from.

    Returns ``date.min`` for an empty dimension, so that no update is treated as superseded.
    """
    warehouse.require(DIM_CUSTOMER)
    return (
        warehouse.read(DIM_CUSTOMER).agg(F.min("date_debut_validite")).first()[0]
        or date.min
    )
