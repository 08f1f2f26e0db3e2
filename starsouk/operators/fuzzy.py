"""An exact edit-distance join that uses shared substrings as blocking keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def edit_distance_join(
    texts: DataFrame, text: str, names: DataFrame, name: str, max_distance: int
) -> DataFrame:
    """Return all text-name pairs within ``max_distance`` edits, with their ``distance``.

    If a text is split into ``max_distance + 1`` segments, at least one is unaffected by the edits,
    so a matching name contains it at nearly the same offset. Texts are keyed by their segments,
    and names by the segments they could share with a text of similar length.
    """
    num_segments = max_distance + 1
    join_keys = ["_length", "_piece_no", "_piece"]
    segment_start = expr(f"int(_length * _piece_no div {num_segments})")
    segment_length = (
        expr(f"int(_length * (_piece_no + 1) div {num_segments})") - segment_start
    )

    text_segments = (
        texts.withColumn("_length", length(text))
        .withColumn("_piece_no", _explode_range(0, num_segments - 1))
        .withColumn("_piece", substring(text, segment_start + 1, segment_length))
    )
    shifted_start = segment_start + col("_shift")
    name_segments = (
        names.withColumn(
            "_length",
            _explode_range(length(name) - max_distance, length(name) + max_distance),
        )
        .withColumn("_piece_no", _explode_range(0, num_segments - 1))
        .withColumn("_shift", _explode_range(-max_distance, max_distance))
        .filter(shifted_start >= 0)
        .withColumn("_piece", substring(name, shifted_start + 1, segment_length))
        .drop("_shift")
        .distinct()
    )
    return (
        text_segments.join(name_segments, join_keys)
        .drop(*join_keys)
        .withColumn("distance", levenshtein(text, name, max_distance))
        .filter("distance >= 0")
        .distinct()
    )
