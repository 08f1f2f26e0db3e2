"""Size-aware join strategies and an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, broadcast, col, expr, last, struct

from starsouk.operators.frames import union_all

SMALL_TABLE_BYTES = 8 * 2**20

# Size in 64-bit words. Gives a 2% false positive rate with ten million keys.
MAX_BLOOM_FILTER_WORDS = 2**21


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate without running a job; very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(*frames: DataFrame) -> bool:
    """Return whether the combined estimated size is at most :data:`SMALL_TABLE_BYTES`."""
    return sum(map(estimated_bytes, frames)) <= SMALL_TABLE_BYTES


def broadcast_if_small(table: DataFrame, *sources: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise let Spark use a shuffle join.

    Spark overestimates the size of join results. If the table grows no faster than its
    ``sources``, pass them to use their size instead.
    """
    return broadcast(table) if is_small(*(sources or (table,))) else table


def _apply_bloom_filter(
    rows: DataFrame, batch: DataFrame, keys: tuple[str, ...], how: str = "left_semi"
) -> DataFrame:
    """Filter rows with a Bloom filter built from the batch's keys.

    The filter uses at most :data:`MAX_BLOOM_FILTER_WORDS` words.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql}, {MAX_BLOOM_FILTER_WORDS})")
    mask = expr(
        " | ".join(f"shiftleft(1L, int({hash_sql} >>> {n} & 63))" for n in (40, 48, 56))
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def split_by_keys(
    rows: DataFrame, batch: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible batch matches and definite non-matches."""
    return _apply_bloom_filter(rows, batch, keys), _apply_bloom_filter(
        rows, batch, keys, "left_anti"
    )


def filter_by_keys(history: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Semi-join a large history table to a batch. Key types must match on both sides.

    Avoids shuffling the full history. A small batch's keys are broadcast. For a larger batch, a
    Bloom filter is broadcast instead and only the rows that pass it are shuffled.
    """
    batch_keys = batch.select(*keys).distinct()
    if is_small(batch):
        return history.join(broadcast(batch_keys), list(keys), "left_semi")
    return _apply_bloom_filter(history, batch, keys).join(
        batch_keys, list(keys), "left_semi"
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Left-join each event to the latest state for its key with ``since <= at``.

    A state with a null ``since`` is valid from the beginning. Both sides are unioned and sorted
    per key, so cost scales with the sum of their sizes rather than the product. Each key is
    processed by a single task, so aggregate events to one row per key and time first.
    """
    attributes = [name for name in states.columns if name not in (key, since)]
    changes = states.select(
        key, col(since).alias(at), struct(*attributes).alias("_state")
    )
    is_event = col("_state").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(at, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([events, changes])
        .withColumn("_latest", last("_state", ignorenulls=True).over(running_window))
        .filter(is_event)
        .select(*events.columns, "_latest.*")
    )
