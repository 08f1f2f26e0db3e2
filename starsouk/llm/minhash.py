"""Character shingling, with MinHash LSH to find candidates and exact Jaccard to verify them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starsouk.llm.batches import list_array, map_texts, lengths_to_offsets, run_starts
from starsouk.llm.characters import GOLDEN_GAMMA, code_points, mix64

# Small enough for a batch's arrays to stay in the CPU cache across all permutations.
_BATCH_BYTES = 2**16
_SHINGLES_PER_CHUNK = 4096


def shingles(lines: Sequence[str], shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every character shingle, and the offsets that delimit the lines.

    A line shorter than ``shingle_size`` is padded to a single shingle.
    """
    points, offsets = code_points([line.ljust(shingle_size, "\n") for line in lines])
    points = points.astype(np.uint64)
    hashes = points[: len(points) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += points[shift : shift + len(hashes)]
    within_line = np.ones(len(hashes), bool)
    within_line[offsets[1:-1, None] - np.arange(1, shingle_size)] = False
    return hashes[within_line], lengths_to_offsets(np.diff(offsets) - shingle_size + 1)


def band_keys(
    line: Column | str, shingle_size: int, bands: int, band_rows: int
) -> Column:
    """Return one LSH bucket key per band of a line's MinHash signature.

    Lines with Jaccard similarity ``j`` share a key with probability
    ``1 - (1 - j**band_rows)**bands``.
    """
    seeds = mix64(
        np.arange(1, bands * band_rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)

    def compute_keys(lines: pa.Array) -> pa.Array:
        shingle_hashes, offsets = shingles(lines.to_pylist(), shingle_size)
        hashes = mix64(shingle_hashes).astype(np.uint32)
        permuted = np.empty_like(hashes)
        signatures = np.empty((len(seeds), len(lines)), np.uint32)
        for factor, minima in zip(seeds.astype(np.uint32), signatures):
            np.minimum.reduceat(
                np.multiply(hashes, factor, permuted), offsets[:-1], out=minima
            )
        band_hashes = (
            (signatures * seeds[:, None]).reshape(bands, band_rows, -1).sum(axis=1)
        )
        return list_array(
            np.arange(len(lines) + 1) * bands, band_hashes.T.ravel().view(np.int64)
        )

    return map_texts(line, "array<bigint>", lambda: compute_keys, _BATCH_BYTES)


def _shingle_sets(lines: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    hashes, offsets = shingles(lines, shingle_size)
    sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def jaccard_of_pairs(
    left_lines: Sequence[str], right_lines: Sequence[str], shingle_size: int
) -> np.ndarray:
    """Return the exact shingle Jaccard similarity of ``left_lines[i]`` and ``right_lines[i]``."""
    similarities = []
    for left, right in zip(
        _shingle_sets(left_lines, shingle_size),
        _shingle_sets(right_lines, shingle_size),
    ):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        similarities.append(
            intersection_size / (len(left) + len(right) - intersection_size)
        )
    return np.array(similarities)


def jaccard_matrix(
    lines: Sequence[str], rows: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return the exact Jaccard similarity of each line indexed by ``rows`` to every line."""
    shingle_sets = _shingle_sets(lines, shingle_size)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    _, columns, line_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Shingles that occur in only one line cannot contribute to an intersection.
    is_shared = line_counts[columns] > 1
    line_indices = np.arange(len(lines)).repeat(sizes)[is_shared]
    columns = (np.cumsum(line_counts > 1) - 1)[columns[is_shared]]
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_CHUNK)

    intersection_sizes = np.zeros((len(rows), len(lines)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(lines), columns[in_chunk].max() + 1), np.float32)
        incidence[line_indices[in_chunk], columns[in_chunk]] = 1
        intersection_sizes += incidence[rows] @ incidence.T
    intersection_sizes[np.arange(len(rows)), rows] = sizes[rows]
    return intersection_sizes / (sizes[rows, None] + sizes - intersection_sizes)
