"""Approximate nearest neighbour search using forests of random-projection trees.

Vectors are hash-partitioned by id into shards of bounded size, so heavily duplicated vectors do not
cause skew. Each shard indexes all its rows in a forest, where each tree recursively splits the rows
at the median of their projections onto a random direction.

A query traverses all trees of a forest with a single priority queue, always expanding the nearest
branch, until it has visited a fraction of the shard. Rows in the visited leaves are reranked by
exact distance. Queries are sent to the shards in blocks, and the top results from each shard are
merged. Every shard gets the same search effort, so recall does not drop as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsouk.operators.ranking import first_per_key, top_n_per_key
from starsouk.storage.scratch import materialize

NUM_NEIGHBOURS = 10
NUM_TREES = 64
LEAF_SIZE = 8
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**20

# Gives a recall of about 0.98 on worst-case data (uniformly distributed vectors) in 64 dimensions.
SEARCH_EFFORT = 2.8
SEARCH_EXPONENT = 0.8

_RERANK_VALUES = 2**15
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees whose nodes are numbered from 1, with children ``2n`` and ``2n + 1``.

    Nodes at the same level of a tree share a projection direction, and a tree's directions are
    orthogonal as far as the dimension allows. ``orders[t]`` holds the row indices in leaf order,
    and ``edges`` holds the leaf boundary offsets.
    """

    directions: np.ndarray
    medians: list[list[float]]
    orders: np.ndarray
    edges: list[int]

    @classmethod
    def grow(cls, vectors: np.ndarray, trees: int, leaf_rows: int, seed: int) -> Forest:
        """Build a forest that indexes all rows of ``vectors``."""
        num_rows, dimension = vectors.shape
        depth = max(math.ceil(math.log2(num_rows / leaf_rows)), 0)
        padded_dimension = max(dimension, depth)
        gaussian = np.random.default_rng(seed).standard_normal(
            (trees, padded_dimension, depth)
        )
        directions = np.linalg.qr(gaussian)[0][:, :dimension].transpose(0, 2, 1)
        medians = np.zeros((trees, 2**depth))
        orders = np.tile(np.arange(num_rows), (trees, 1))
        for tree, order in enumerate(orders):
            for level, projected in enumerate(directions[tree] @ vectors.T):
                splits = np.arange(2 ** (level + 1) + 1) * num_rows >> level + 1
                nodes = np.arange(2**level).repeat(np.diff(splits[::2]))
                # Sorting by (node, projection, row) is much faster with one packed integer key.
                ranks = np.unique(projected, return_inverse=True)[1]
                order[:] = order[
                    np.argsort((nodes * num_rows + ranks[order]) * num_rows + order)
                ]
                below = projected[order[splits[1::2] - 1]]
                above = projected[order[splits[1::2]]]
                medians[tree, 2**level : 2 ** (level + 1)] = (below + above) / 2
        leaf_offsets = np.arange(2**depth + 1) * num_rows >> depth
        return cls(directions, medians.tolist(), orders, leaf_offsets.tolist())

    def _nearest_leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf, in best-first order across all trees."""
        projections = (self.directions @ query).tolist()
        leaf_offsets = self.edges
        first_leaf = len(self.edges) - 1
        # A branch's cost is the sum of the squared margins crossed to reach it.
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heappop(queue)
            medians = self.medians[tree]
            for projected in projections[tree][node.bit_length() - 1 :]:
                margin = projected - medians[node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - first_leaf
            yield self.orders[tree, leaf_offsets[leaf] : leaf_offsets[leaf + 1]]

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return at least ``min_candidates`` row indices from the nearest leaves, if available."""
        seen = np.zeros(self.orders.shape[1], bool)
        leaves = self._nearest_leaves(query)
        while (
            remaining := min(min_candidates, len(seen)) - int(np.count_nonzero(seen))
        ) > 0:
            visited = []
            while remaining > 0:
                visited.append(rows := next(leaves))
                remaining -= len(rows)
            seen[np.concatenate(visited)] = True
        return np.flatnonzero(seen)


def _distances(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact Euclidean distances to the given rows, in chunks that fit the CPU cache."""
    squared_distances = np.empty(len(rows))
    chunk_size = _RERANK_VALUES // len(query) + 1
    for start in range(0, len(rows), chunk_size):
        diffs = vectors.take(rows[start : start + chunk_size], axis=0)
        diffs -= query
        squared_distances[start : start + chunk_size] = np.square(diffs, out=diffs).sum(
            axis=1
        )
    return np.sqrt(squared_distances)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, sorted by value and then by index."""
    threshold = np.partition(values, k)[k] if len(values) > k else math.inf
    indices = np.flatnonzero(values <= threshold)
    return indices[np.argsort(values[indices], kind="stable")[:k]]


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1).astype(np.float64)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, trees: int, effort: float
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard)
    forest = Forest.grow(vectors, trees, LEAF_SIZE, seed=shard["shard"][0].as_py())
    min_candidates = max(math.ceil(effort * len(ids) ** SEARCH_EXPONENT), 8 * k)
    results = []
    for query_id, query in zip(queries["id"].to_numpy(), _to_matrix(queries)):
        rows = forest.candidates(query, min_candidates)
        rows = rows[ids[rows] != query_id]
        distances = _distances(vectors, rows, query)
        top_k = _smallest_k_indices(distances, k)
        results.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``(id, vector, dimension)`` row per non-null id with a finite, nonzero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    renamed_df = valid_df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return first_per_key(renamed_df, ["id"], ["vector"]).withColumn(
        "dimension", array_size("vector")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    trees: int = NUM_TREES,
    effort: float = SEARCH_EFFORT,
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties go to the
    smaller id, and a query never matches its own id. A shard of ``n`` rows reranks
    ``effort * n ** 0.8`` candidates; increasing ``effort`` or ``trees`` improves recall. Each task
    holds about ``shard_values`` vector components and ``block_values`` query components.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the vector that sorts first is used. Vectors of
    different dimensions are never compared. If either input is empty, the result is empty.
    """
    vectors, queries = materialize(_select_valid_vectors(vectors)), materialize(
        _select_valid_vectors(queries)
    )
    num_shards, num_blocks = (
        math.ceil((df.agg(F.sum("dimension")).first()[0] or 1) / values_per_partition)
        for df, values_per_partition in (
            (vectors, shard_values),
            (queries, block_values),
        )
    )
    group_keys = ["dimension", "shard", "block"]
    vector_shards = vectors.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_blocks = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    shard_results = (
        vector_shards.groupBy(group_keys)
        .cogroup(query_blocks.groupBy(group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, trees, effort),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    top_k = top_n_per_key(shard_results, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")
