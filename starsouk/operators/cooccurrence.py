"""Exact item co-occurrence counts without enumerating the item pairs in each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_WORD_BITS = 64


def cooccurrence(members: DataFrame, group: str, item_index: str) -> DataFrame:
    """Return ``(item_a, item_b, n_groups)`` for all ``item_a <= item_b`` that share a group.

    Item indexes must be dense. Each group's items are packed into a bitmap of 64-bit words, so even
    a group with every item needs only one row per word. Identical word pairs are aggregated across
    groups and counts are summed one word at a time. This is a tiled product of the membership
    matrix with its transpose.
    """
    bitmaps = members.groupBy(
        group, expr(f"{item_index} div {_WORD_BITS}").alias("word")
    ).agg(
        expr(f"bit_or(shiftleft(1L, int({item_index} % {_WORD_BITS})))").alias("bits")
    )
    tiles = (
        bitmaps.toDF(group, "word_a", "bits_a")
        .join(bitmaps.toDF(group, "word_b", "bits_b"), group)
        .filter("word_a <= word_b")
        .groupBy("word_a", "bits_a", "word_b", "bits_b")
        .count()
    )
    bit_sums_sql = ", ".join(
        f"sum(getbit(bits_b, {bit}) * count)" for bit in range(_WORD_BITS)
    )
    return (
        tiles.selectExpr("*", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit_a")
        .filter("getbit(bits_a, bit_a) = 1")
        .groupBy(expr(f"word_a * {_WORD_BITS} + bit_a").alias("item_a"), "word_b")
        .agg(expr(f"array({bit_sums_sql})").alias("sums"))
        .selectExpr("item_a", "word_b", "posexplode(sums) AS (bit_b, n_groups)")
        .selectExpr("item_a", f"word_b * {_WORD_BITS} + bit_b AS item_b", "n_groups")
        .filter("n_groups > 0 AND item_a <= item_b")
    )
