"""Row-preserving joins and group aggregates that handle skew by spreading hot keys across tasks.

Hot key detection only affects partitioning. It never drops rows, and the result is the same
for any set of hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starsouk.operators.frames import alias_columns, union_all
from starsouk.operators.joins import is_small, split_by_keys
from starsouk.session import shuffle_partitions

MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 1000
SALTS_PER_PARTITION = 16

# Expected number of sampled rows for a key exactly at the hot key threshold.
PROBE_HITS = 50


@dataclass(frozen=True)
class HotKeys:
    """A column's hot keys, stored as a mapping from key hash to number of salt buckets."""

    slices: Mapping[int, int]

    def holds(self, key: str) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(
            f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in self.slices)})"
        )

    def slice_count(self, key: str) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        return when(
            self.holds(key), expr(f"map({entries})[xxhash64({key})]")
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Sample a column to find keys that would fill more than half a shuffle partition.

    The sample size, and therefore the number of hot keys, is bounded regardless of input size.
    """
    row_count = rows.count()
    rows_per_partition = row_count / shuffle_partitions(rows.sparkSession)
    hot_threshold = max(rows_per_partition / 2, row_count / MAX_HOT_KEYS, MIN_HOT_ROWS)
    if row_count < hot_threshold:
        return HotKeys({})
    fraction = PROBE_HITS / hot_threshold
    sample = rows.select(key).sample(fraction, seed=1)
    counts = (
        sample.groupBy(xxhash64(key))
        .count()
        .filter(col("count") >= PROBE_HITS)
        .collect()
    )
    salts_per_hit = SALTS_PER_PARTITION / (fraction * rows_per_partition)
    return HotKeys(
        {key_hash: math.ceil(count * salts_per_hit) for key_hash, count in counts}
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    row_id: Column | str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key. ``how`` must be ``left`` or ``inner``.

    Rows with a hot key are salted by ``row_id``, and only lookup rows for hot keys are replicated.
    """
    hot = hot or find_hot_keys(rows, key)
    if not hot.slices:
        return rows.join(table, key, how)
    num_salts = hot.slice_count(key)
    salted = rows.withColumn("_slice", pmod(F.hash(row_id), num_salts))
    replicated = table.withColumn("_slice", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_slice"], how).drop("_slice")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    row_id: Column | str,
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the table is small, and :func:`salted_join` otherwise.

    ``sized_by`` is a DataFrame whose known size is an upper bound on the table's size.
    """
    if is_small(table if sized_by is None else sized_by):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, row_id=row_id, how=how)


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, *, row_id: Column | str
) -> DataFrame:
    """Left-join to a materialized lookup table that few rows match.

    Like :func:`broadcast_or_salted_join`, but only candidate matches are shuffled.
    """
    if is_small(table):
        return broadcast_or_salted_join(rows, table, key, row_id=row_id)
    candidates, unmatched = split_by_keys(rows, table, key)
    return union_all([salted_join(candidates, table, key, row_id=row_id), unmatched])


def with_group_totals(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    *,
    row_id: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, shuffling the rows only once.

    Non-hot keys use a window. Hot keys are aggregated map-side and the results (at most
    :data:`MAX_HOT_KEYS` rows) are broadcast, while their input rows are salted by ``row_id``.
    """
    hot = hot or find_hot_keys(rows, key)
    if not hot.slices:
        window = Window.partitionBy(key)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    hot_totals = (
        rows.filter(hot.holds(key))
        .groupBy(col(key).alias("_hot_key"))
        .agg(struct(*alias_columns(aggregates)).alias("_hot"))
    )
    is_hot = col("_hot").isNotNull()
    window = Window.partitionBy(key, "_scatter")
    return (
        rows.join(broadcast(hot_totals), col(key).eqNullSafe(col("_hot_key")), "left")
        .withColumn("_scatter", when(is_hot, col(row_id)))
        .withColumns(
            {
                name: when(is_hot, col("_hot")[name]).otherwise(agg.over(window))
                for name, agg in aggregates.items()
            }
        )
        .drop("_hot_key", "_hot", "_scatter")
    )
