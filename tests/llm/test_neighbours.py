"""Tests for projection forest nearest-neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsouk.llm import queries
from starsouk.llm.corpus import read_table
from starsouk.llm.neighbours import Forest, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(
    neighbours: list, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id in query_ids:
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        del distances[query_id]
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[r.vec_id] for r in rows], 1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert len(neighbours) == 10 * len(query_ids)
    return hits / len(neighbours)


def test_each_tree_indexes_all_rows_and_search_stops_early():
    vectors = np.random.default_rng(1).standard_normal((1000, 16))
    forest = Forest.grow(vectors, trees=8, leaf_rows=8, seed=0)
    assert (np.sort(forest.orders) == np.arange(1000)).all()
    assert max(np.diff(forest.edges)) <= 8
    for row in range(0, 1000, 50):
        assert row in forest.candidates(vectors[row], 1)
        assert 100 <= len(forest.candidates(vectors[row], 100)) < 108
    assert len(forest.candidates(vectors[0], 5000)) == 1000


def test_recall_across_multiple_shards_and_blocks(spark, many_partitions):
    matrix = np.random.default_rng(2).standard_normal((6000, 32)).astype(np.float32)
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    neighbours = nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), shard_values=2000 * 32, block_values=25 * 32
    )
    assert recall(neighbours.collect(), vectors, list(range(0, 6000, 100))) >= 0.95


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_recall_on_sample_embeddings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours = queries.embedding_neighbours(spark, data_dir).collect()
    assert recall(neighbours, vectors, [n for n in vectors if n % 100 == 0]) >= 0.9


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
    ]
    rows += [(9, [-math.inf, 1.0]), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": lit(1), "score": lit(1)}
    )
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id = 0 OR vec_id > 3"))
    assert sorted(neighbours.collect()) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
    ]
    assert nearest_neighbours(vectors.limit(0), vectors).isEmpty()
    assert nearest_neighbours(vectors, vectors.limit(0)).isEmpty()


def test_identical_vectors_are_ranked_by_ascending_id(spark):
    matrix = np.random.default_rng(3).standard_normal((3000, 8)).astype(np.float32)
    matrix[::2] = matrix[0]
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    neighbours = (
        nearest_neighbours(df, df.filter("vec_id = 2000")).orderBy("rank").collect()
    )
    assert [(row.vec_id, row.score) for row in neighbours] == [
        (n, 0.0) for n in range(0, 20, 2)
    ]
