"""Document fingerprinting with closed syncmers.

A k-mer, here ``k`` bytes of UTF-8, is a closed syncmer if its smallest s-mer, in hash order, is its
first or its last (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection is
independent of the surrounding context, so two texts get the same anchors wherever they match, and
any ``2k - s - 1`` consecutive bytes contain at least one anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)
from xxhash import xxh64_intdigest

from starsouk.llm.batches import (
    list_array,
    map_texts,
    lengths_to_offsets,
    struct_array,
    utf8_bytes,
)
from starsouk.llm.characters import GOLDEN_GAMMA, mix64
from starsouk.llm.corpus import deduplicate_by_id, repartition_if_small
from starsouk.operators.skew import with_group_totals
from starsouk.storage.scratch import materialize

KMER_LENGTH = 20
SMER_LENGTH = 5

_WORD_BYTES = 8


def _first_bytes(words: np.ndarray, num_bytes: int) -> np.ndarray:
    return words & np.uint64(2 ** (8 * min(num_bytes, _WORD_BYTES)) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _compute_anchors(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    size = len(data)
    padded = np.concatenate([data, np.zeros(k + _WORD_BYTES, np.uint8)])
    # View the eight bytes starting at each position as one uint64.
    words = np.ndarray(size + k, "<u8", padded, strides=1)

    smer_hashes = _first_bytes(words, s) * GOLDEN_GAMMA
    minima = _sliding_minimum(smer_hashes, k - s + 1)[:size]
    starts = np.flatnonzero(
        (smer_hashes[:size] == minima) | (smer_hashes[k - s :][:size] == minima)
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + k <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]

    hashes = np.full(len(starts), GOLDEN_GAMMA)
    for byte_offset in range(0, k, _WORD_BYTES):
        hashes = mix64(
            hashes ^ _first_bytes(words[starts + byte_offset], k - byte_offset)
        )
    positions = (starts - offsets[text_indices]).astype(np.int32)

    counts = np.bincount(text_indices, minlength=len(texts))
    short_indices = np.flatnonzero((counts == 0) & (np.diff(offsets) > 0))
    fallback_hashes = [
        xxh64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in short_indices
    ]
    insert_indices = lengths_to_offsets(counts)[short_indices]
    hashes = np.insert(hashes, insert_indices, np.array(fallback_hashes, np.uint64))
    counts[short_indices] = 1
    anchor_offsets = lengths_to_offsets(counts)
    return struct_array(
        hashes=list_array(anchor_offsets, hashes.view(np.int64)),
        positions=list_array(anchor_offsets, np.insert(positions, insert_indices, 0)),
    )


def syncmer_anchors(
    text: Column | str, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> Column:
    """Return a struct with the ``hashes`` and byte ``positions`` of a text's closed syncmers.

    About ``2 / (k - s + 1)`` of all k-mers are selected, including those whose first or last s-mer
    ties for the minimum. A text too short to contain a syncmer is hashed whole as a single anchor,
    and a null or empty text has no anchors. Texts are never truncated. As this is a column
    expression, duplicate rows, other columns and empty DataFrames pass through unchanged.
    """
    if not 0 < s <= _WORD_BYTES or s >= k:
        raise ValueError(f"s must be between 1 and {_WORD_BYTES}, and less than k")
    schema = "hashes array<bigint>, positions array<int>"
    return map_texts(text, schema, lambda: lambda texts: _compute_anchors(texts, k, s))


def fingerprint(anchors: Column) -> Column:
    """Return a text's sorted, distinct anchor hashes. Equal texts have equal fingerprints."""
    return sort_array(array_distinct(anchors["hashes"]))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    total_size = array_size(left) + array_size(right)
    return coalesce(
        try_divide(total_size, array_size(array_union(left, right))) - 1, lit(1.0)
    )


def find_duplicate_spans(
    docs: DataFrame, min_anchors: int = 4, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> DataFrame:
    """Find spans duplicated from an earlier document, using anchors matched at a constant offset.

    Each anchor is matched only to its first occurrence in the corpus, by ``doc_id`` and position,
    so output grows linearly, not quadratically, with the number of documents sharing a passage.
    Returns ``doc_id``, the byte range ``begin`` to ``end`` spanning the outermost matches,
    ``source_id``, ``source_begin`` and ``n_anchors``. Null and empty texts produce no spans. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    anchors = repartition_if_small(deduplicate_by_id(docs)).select(
        "doc_id", syncmer_anchors("text", k, s).alias("found")
    )
    exploded = anchors.select(
        "doc_id", inline(arrays_zip("found.hashes", "found.positions"))
    )
    aggregations = {"first": F.min(struct("doc_id", "position"))}
    matched = with_group_totals(
        materialize(exploded.toDF("doc_id", "hash", "position")),
        "hash",
        aggregations,
        row_id="doc_id",
    )
    shift = (col("position") - col("first.position")).alias("shift")
    return (
        matched.filter("first.doc_id != doc_id")
        .groupBy("doc_id", col("first.doc_id").alias("source_id"), shift)
        .agg(
            F.min("position").alias("begin"),
            (F.max("position") + k).alias("end"),
            count("*").alias("n_anchors"),
        )
        .filter(col("n_anchors") >= min_anchors)
        .selectExpr(
            "doc_id",
            "begin",
            "end",
            "source_id",
            "begin - shift AS source_begin",
            "n_anchors",
        )
    )
