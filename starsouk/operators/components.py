"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations grows with the logarithm of a component's size
rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from starsouk.operators.skew import find_hot_keys, with_group_totals
from starsouk.storage.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
        .filter("lowest < node AND degree > 1")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    symmetric_edges = _symmetrize_edges(edges)
    # Large-star never increases a node's count of smaller neighbours, so both steps share hot keys.
    hot_keys = find_hot_keys(symmetric_edges, "node")
    min_agg = {"lowest": F.min("neighbour")}
    large_star = (
        with_group_totals(
            symmetric_edges, "node", min_agg, row_id="neighbour", hot=hot_keys
        )
        .filter("neighbour > node")
        .selectExpr("neighbour", "least(lowest, node)")
        .toDF("node", "neighbour")
    )
    return (
        with_group_totals(
            large_star.distinct(), "node", min_agg, row_id="neighbour", hot=hot_keys
        )
        .selectExpr("IF(neighbour = lowest, node, neighbour) AS node", "lowest AS root")
        .distinct()
    )


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node."""
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges
