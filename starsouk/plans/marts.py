"""Create and refresh data marts from the stored star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from starsouk.model.marts import MART_DEFINITIONS
from starsouk.model.star import StoredStarSchema
from starsouk.schema import MARTS
from starsouk.session import default_settings, run_concurrently
from starsouk.storage.table import Table
from starsouk.storage.warehouse import SMALL_SPLIT_SETTINGS, Warehouse

log = logging.getLogger(__name__)


def _for_each_mart(
    warehouse: Warehouse, marts: Sequence[Table], action: Callable[[Table], str]
) -> dict[str, str]:
    with default_settings(warehouse.spark, SMALL_SPLIT_SETTINGS):
        results = run_concurrently(
            warehouse.spark, [partial(action, mart) for mart in marts]
        )
    statuses = {mart.name: result for mart, result in zip(marts, results)}
    for name, status in statuses.items():
        log.info("%s: %s", name, status)
    return statuses


def create_marts(
    warehouse: Warehouse, marts: Sequence[Table] = MARTS, label: str = "created"
) -> dict[str, str]:
    """Create any missing marts and return ``created`` or ``exists`` for each mart."""
    star = StoredStarSchema(warehouse)

    def create(mart: Table) -> str:
        if warehouse.exists(mart):
            return "exists"
        warehouse.replace(mart, MART_DEFINITIONS[mart](star), label)
        return "created"

    return _for_each_mart(warehouse, marts, create)


def refresh_marts(
    warehouse: Warehouse, marts: Sequence[Table] = MARTS, label: str = "refreshed"
) -> dict[str, str]:
    """Recompute the marts and return ``refreshed`` or ``failed`` for each mart.

    Failures are logged as warnings. A failed mart keeps its existing rows and does not block
    the others.
    """
    star = StoredStarSchema(warehouse)

    def refresh(mart: Table) -> str:
        try:
            warehouse.replace(mart, MART_DEFINITIONS[mart](star), label)
        except Exception as error:
            log.warning("%s was not refreshed: %s", mart.name, error)
            return "failed"
        return "refreshed"

    return _for_each_mart(warehouse, marts, refresh)
