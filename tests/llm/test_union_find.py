"""Test the distributed union-find against a set-based reference implementation."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starsouk.llm.batches import rebatch_by_key
from starsouk.llm.union_find import find_roots
from tests.llm.samples import reference_component_roots


def test_root_is_min_node_id_for_chains_stars_and_cycles(spark, as_at_scale):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [(n, n + 1) for n in range(-200, 200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2**62, n) for n in range(5000, 5500)] + [
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    edges += [
        (rng.randrange(8000, 8400), rng.randrange(8000, 8400)) for _ in range(250)
    ]
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_roots(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert find_roots(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 9))
def test_rebatch_never_splits_key_across_batches(keys, batch_rows, table_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    key_batches = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", table_rows)
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert all(prev[-1] != curr[0] for prev, curr in zip(key_batches, key_batches[1:]))
