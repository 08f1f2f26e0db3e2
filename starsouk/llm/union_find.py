"""Distributed union-find over 64-bit node ids.

The forest is a table of ``(node, root)`` pointers, each to a smaller id. Two steps alternate until
every node has a single pointer, to the smallest id in its connected component:

union
    pointers are partitioned by node, and each task merges its sets locally
find
    each pointer is redirected to its grandparent (pointer jumping), which halves every path

Neither step adds pointers. A large component causes skew, as many nodes point to one root, so the
union step never partitions by root and the find step salts hot roots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starsouk.llm.batches import rebatch_by_key
from starsouk.operators.skew import broadcast_or_salted_join
from starsouk.storage.scratch import materialize

POINTER_SCHEMA = "node bigint, root bigint"
POINTERS_PER_MERGE = 1_000_000


def merge_sets(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory; return the non-root ids and the root (smallest id) of each."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(ids))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(ids))
    return ids[is_child], ids[parent[is_child]]


def _union(pointers: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node", POINTERS_PER_MERGE):
            nodes, roots = merge_sets(
                batch["node"].to_numpy(), batch["root"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    return (
        pointers.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, POINTER_SCHEMA)
    )


def _find(forest: DataFrame) -> DataFrame:
    parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
    joined = broadcast_or_salted_join(
        forest, parents, "root", row_id="node", sized_by=forest
    )
    return joined.select("node", coalesce("above", "root").alias("root"))


def _is_flat(forest: DataFrame) -> bool:
    endpoints = forest.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    per_id = endpoints.groupBy("id").agg(
        expr("any(points) AND count(*) > 1").alias("unsettled")
    )
    return per_id.filter("unsettled").count() == 0


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node; a root is the smallest id in its component.

    ``edges`` must have two non-null integer columns. Duplicate edges and self-loops are allowed.
    Edges are partitioned by the first column, so to avoid skew put high-degree nodes in the second,
    as :func:`merge_sets` does.
    """
    pointers = edges.toDF("node", "root").selectExpr(
        "bigint(node) node", "bigint(root) root"
    )
    forest = materialize(_union(pointers))
    while not _is_flat(forest):
        forest = materialize(_union(_find(forest)))
    return forest
