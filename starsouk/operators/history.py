"""Slowly changing dimensions: version histories (type 2) and overwrites (type 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from starsouk.operators.numbering import number_rows
from starsouk.operators.ranking import first_per_key
from starsouk.storage.scratch import materialize


def build_scd2_versions(
    changes: DataFrame,
    key: str,
    date_col: str,
    sequence_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD type 2 versions, valid over ``[valid_from, valid_to)``, from full-row changes.

    Only the record with the highest ``sequence_col`` is kept per key and day, which also bounds
    each window partition by the number of days. A change in ``tracked_cols`` starts a new
    ``version``; any other record overwrites the current one. Arrival order and duplicates do not
    affect the result.
    """
    daily_changes = first_per_key(
        changes, [key, date_col], [desc_nulls_last(sequence_col)]
    )
    key_window = Window.partitionBy(key).orderBy(date_col)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state = struct(*tracked_cols)
    is_new_version = col("_opens")
    return (
        daily_changes.withColumn(
            "_opens", ~state.eqNullSafe(lag(state).over(key_window))
        )
        .withColumns(
            {
                "version": count_if(is_new_version).over(running_window),
                "valid_from": F.max(when(is_new_version, col(date_col))).over(
                    running_window
                ),
                "valid_to": lead(date_col).over(key_window),
                "_is_last": lead(is_new_version, default=True).over(key_window),
            }
        )
        .filter("_is_last")
        .drop("_opens", "_is_last", date_col, sequence_col)
    )


def build_scd1_upserts(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    stamp: Sequence[str],
    attributes: Sequence[str],
    surrogate: str,
) -> DataFrame:
    """Return the SCD type 1 rows to upsert, with any stored ``surrogate`` key and an ``outcome``.

    Keeps the update with the highest ``stamp`` per key, unless the stored row's is at least as
    high. ``outcome`` is ``inserted``, ``updated`` or, for equal ``attributes``, ``unchanged``.
    """
    latest_updates = first_per_key(updates, [key], [desc(name) for name in stamp])
    existing = stored.select(
        key,
        surrogate,
        struct(*stamp).alias("_stamp"),
        struct(*attributes).alias("_values"),
    )
    is_new = col(surrogate).isNull()
    outcome = (
        when(is_new, "inserted")
        .when(struct(*attributes) == col("_values"), "unchanged")
        .otherwise("updated")
    )
    return (
        latest_updates.join(existing, key, "left")
        .filter(is_new | (struct(*stamp) > col("_stamp")))
        .withColumn("outcome", outcome)
        .drop("_stamp", "_values")
    )


def fill_surrogate_keys(
    rows: DataFrame, surrogate: str, order: Sequence[str], after: int
) -> DataFrame:
    """Fill null surrogate keys sequentially from ``after + 1``, preserving existing keys."""
    staged = materialize(rows)
    is_missing_key = isnull(surrogate)
    numbered = number_rows(staged.filter(is_missing_key), order, surrogate, after)
    return staged.filter(~is_missing_key).unionByName(numbered)
