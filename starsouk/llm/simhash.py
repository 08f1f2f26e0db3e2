"""Near-duplicate document detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` only if some value is within ``ceil(r / 2)`` of
both. Each distinct fingerprint therefore emits all variants in a Hamming ball of that radius. The
variants are shuffled, and fingerprints that collide on one become candidate pairs, which are
deduplicated and verified.

A distance of 4 means 2,081 variants per fingerprint. To keep the shuffle small they are grouped
into *bundles*: one row represents all of a fingerprint's variants that share their leading bits,
the *cell*, and is expanded by the task that processes that cell. An oversized cell is split on
further bits until it fits in a task. Fingerprints that share a variant are paired only with the one
nearest to it, which gives the same connected components as comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, expr, get, lit
from xxhash import xxh64_intdigest

from starsouk.llm.batches import slice_by_weight, map_texts, run_starts, rebatch_by_key
from starsouk.llm.corpus import deduplicate_by_id, repartition_if_small
from starsouk.llm.union_find import find_roots, merge_sets
from starsouk.operators.frames import union_all
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.skew import broadcast_or_salted_join
from starsouk.session import shuffle_partitions
from starsouk.storage.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

CELL_VARIANTS = 1_000_000
_CELL_BITS = (12, 20, 28, 36, 48, FINGERPRINT_BITS)
_FINGERPRINTS_PER_TASK = 20_000
_BUNDLES_PER_READ = 50_000
_VARIANTS_PER_SORT = 100_000
_LINK_SCHEMA = "one bigint, other bigint"


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles], ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as the bitwise majority of the XXH64 hashes of word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each
    time, and tied bits are 0. Text shorter than ``shingle_words`` words forms a single shingle, and
    null or blank text gives 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return map_texts(text, "bigint", lambda: fingerprint_batch)


def _hamming_ball(bits: range, radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the given bits set."""
    flips = (
        positions
        for count in range(radius + 1)
        for positions in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    ).view(np.int64)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _refine_bundles(
    bundles: DataFrame, parent_bits: int, cell_bits: int, radius: int
) -> DataFrame:
    """Split bundles by enumerating the flips in the next bits of the cell prefix."""
    masks = _hamming_ball(
        range(FINGERPRINT_BITS - cell_bits, FINGERPRINT_BITS - parent_bits), radius
    )
    mask_array = expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
    return (
        bundles.select("fingerprint", "flips", explode(mask_array).alias("mask"))
        .selectExpr("fingerprint", "flips | mask AS flips")
        .filter(bit_count("flips") <= radius)
        .withColumn(
            "cell",
            expr(
                f"shiftrightunsigned(fingerprint ^ flips, {FINGERPRINT_BITS - cell_bits})"
            ),
        )
    )


def _find_variant_collisions(
    fingerprints: np.ndarray, flips: np.ndarray, balls: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand bundles and pair the fingerprints that share a variant with the one nearest to it."""
    flip_counts = _hamming_distance(flips, 0)
    index_groups = [np.flatnonzero(flip_counts == count) for count in range(len(balls))]
    centres = fingerprints ^ flips
    variants = np.concatenate(
        [(centres[idx, None] ^ ball).ravel() for idx, ball in zip(index_groups, balls)]
    )
    sources = np.concatenate(
        [fingerprints[idx].repeat(len(ball)) for idx, ball in zip(index_groups, balls)]
    )

    order = np.argsort(variants)
    duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_indices = order[np.union1d(duplicates, duplicates + 1)]
    variants = variants[collision_indices]
    sources = sources[collision_indices]

    order = np.lexsort((sources, _hamming_distance(sources, variants), variants))
    sources = sources[order]
    starts = run_starts(variants[order])
    return sources, sources[starts].repeat(np.diff(starts, append=len(sources)))


def _link_cells(bundles: DataFrame, cell_bits: int, max_distance: int) -> DataFrame:
    radius = -(-max_distance // 2)

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [
            _hamming_ball(range(FINGERPRINT_BITS - cell_bits), radius - num_flips)
            for num_flips in range(radius + 1)
        ]
        ball_sizes = np.array([len(ball) for ball in balls])
        for table in rebatch_by_key(batches, "cell", _BUNDLES_PER_READ):
            fingerprints, flips, cells = (column.to_numpy() for column in table.columns)
            starts = run_starts(cells)
            weights = np.add.reduceat(ball_sizes[_hamming_distance(flips, 0)], starts)
            boundaries = np.append(starts, len(cells))
            for start, end in slice_by_weight(weights, _VARIANTS_PER_SORT):
                row_slice = slice(boundaries[start], boundaries[end])
                left, right = _find_variant_collisions(
                    fingerprints[row_slice], flips[row_slice], balls
                )
                within_distance = _hamming_distance(left, right) <= max_distance
                left, right = merge_sets(left[within_distance], right[within_distance])
                yield pa.record_batch({"one": left, "other": right})

    return (
        bundles.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(link_partition, _LINK_SCHEMA)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_cell_variants: int = CELL_VARIANTS,
) -> DataFrame:
    """Return edges ``(one, other)`` that connect all fingerprints within ``max_distance`` bits.

    The ``fingerprint`` column must hold distinct values. Every edge is within the distance, but
    transitively redundant edges may be omitted. No cell has more than ``max_cell_variants``
    variants, unless it covers a single value, where the size of a Hamming ball bounds it instead.
    """
    radius = -(-max_distance // 2)
    # Fingerprint files are small but expensive to process, so their splits give too few tasks.
    num_tasks = fingerprints.count() // _FINGERPRINTS_PER_TASK + 1
    repartitioned = fingerprints.repartition(
        min(num_tasks, shuffle_partitions(fingerprints.sparkSession)), "fingerprint"
    )
    bundles = repartitioned.selectExpr("fingerprint", "0L AS flips")
    links = []
    for parent_bits, cell_bits in zip((0, *_CELL_BITS), _CELL_BITS):
        bundles = _refine_bundles(bundles, parent_bits, cell_bits, radius)
        suffix_bits = FINGERPRINT_BITS - cell_bits
        ball_sizes = [
            sum(comb(suffix_bits, n) for n in range(radius - num_flips + 1))
            for num_flips in range(radius + 1)
        ]
        variant_count = F.sum(get(lit(ball_sizes), bit_count("flips"))).alias("load")
        cell_sizes = bundles.groupBy("cell").agg(variant_count)
        oversized_cells = materialize(
            cell_sizes.filter(col("load") > max_cell_variants)
        )
        if not suffix_bits or oversized_cells.isEmpty():
            links.append(_link_cells(bundles, cell_bits, max_distance))
            break
        flagged = broadcast_or_salted_join(
            bundles, oversized_cells, "cell", row_id="fingerprint"
        )
        small_cell_bundles = flagged.filter("load IS NULL").select(*bundles.columns)
        links.append(_link_cells(small_cell_bundles, cell_bits, max_distance))
        bundles = materialize(
            flagged.filter("load IS NOT NULL").select("fingerprint", "flips")
        )
    return union_all(links)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked transitively
    into connected components. Fingerprints are deduplicated before the search, so a large group of
    exact duplicates costs the same as one document. Null and blank texts share the fingerprint 0,
    and long texts are not truncated. There is one output row per input row, including duplicates.
    A row with a null id is linked normally, but ``component_id`` is null only if the component has
    no other id. Other columns are ignored, and empty input gives empty output.
    """
    hashed = repartition_if_small(docs).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed)
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_roots(link_fingerprints(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )

    with_roots = fingerprints.join(broadcast_if_small(roots), "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = broadcast_or_salted_join(
        with_roots, component_ids, "root", row_id="fingerprint", sized_by=fingerprints
    )
    return broadcast_or_salted_join(
        hashed, components, "fingerprint", row_id="doc_id", sized_by=fingerprints
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each :func:`find_near_duplicates` component.

    Rows with a null id are dropped and documents are deduplicated by id. Kept rows are unchanged.
    """
    docs = deduplicate_by_id(docs)
    components = find_near_duplicates(docs, shingle_words, max_distance)
    duplicates = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
