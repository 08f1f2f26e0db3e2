"""Test generic operators against brute-force results, using many shuffle partitions to mimic scale."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations_with_replacement
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr, spark_partition_id

from starsouk.operators import joins
from starsouk.operators.components import connected_components
from starsouk.operators.cooccurrence import cooccurrence
from starsouk.operators.fuzzy import edit_distance_join
from starsouk.operators.history import build_scd2_versions
from starsouk.operators.numbering import (
    with_running_total,
    number_range_partitions,
    number_rows,
)
from starsouk.operators.quantiles import lower_medians
from starsouk.operators.ranking import first_per_key
from starsouk.operators.skew import find_hot_keys, salted_join, with_group_totals
from tests.support import compute_connected_components, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 997) END AS key"
    return spark.range(0, SKEWED_ROWS, numPartitions=4).selectExpr("id", key_expr)


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_first_per_key_keeps_first_row_in_sort_order(spark):
    df = spark.createDataFrame(
        [("a", 3), ("a", 1), (None, 5), (None, 4), ("b", 2)], ["k", "n"]
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["n"])) == [
        (None, 4),
        ("a", 1),
        ("b", 2),
    ]


def test_find_hot_keys_detects_only_skewed_keys(spark, skewed):
    assert len(find_hot_keys(skewed, "key").slices) == 2
    assert not find_hot_keys(skewed, "id").slices
    assert not find_hot_keys(skewed.limit(0), "key").slices


def test_group_totals_are_exact_and_avoid_partition_skew(skewed):
    aggregations = {"size": F.count("*"), "first": F.min("id")}
    result_df = with_group_totals(skewed, "key", aggregations, row_id="id").checkpoint()
    ids_by_key = defaultdict(list)
    for id_, key in collect_sorted_rows(skewed):
        ids_by_key[key].append(id_)
    expected = sorted(
        (id_, key, len(ids), ids[0]) for key, ids in ids_by_key.items() for id_ in ids
    )
    assert collect_sorted_rows(result_df) == expected
    assert get_max_partition_size(result_df) < SKEWED_ROWS / 5


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_avoids_partition_skew(
    spark, skewed, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], ["key", "v"]
    )
    result_df = salted_join(skewed, lookup_df, "key", row_id="id", how=how).checkpoint()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert get_max_partition_size(result_df) < result_df.count() / 3


def test_row_numbers_follow_sort_order_without_gaps(skewed):
    numbered_df = number_rows(skewed, [desc_nulls_last("key"), "id"], "n", after=10)
    sorted_by_id = collect_sorted_rows(skewed)
    sorted_by_key = sorted(sorted_by_id, key=lambda row: row[1] or "", reverse=True)
    assert collect_sorted_rows(numbered_df, "n", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_by_key, start=11)
    ]
    assert number_rows(skewed.limit(0), ["id"], "n").count() == 0


def test_excluded_rows_get_null_row_numbers(spark):
    partitioned_df = spark.range(1000).repartitionByRange("id")
    is_counted = expr("id >= 500 AND id % 2 = 0")
    row_numbers = dict(
        number_range_partitions(
            partitioned_df, [~is_counted, "id"], "n", is_counted
        ).collect()
    )
    assert row_numbers == dict.fromkeys(range(1000)) | {
        498 + 2 * n: n for n in range(1, 251)
    }


def test_running_totals_are_exact(spark):
    df = spark.range(2000).selectExpr(
        "id", "CAST((id % 7 - 2) / 4 AS decimal(10,2)) AS value"
    )
    running_totals = list(accumulate(Decimal(id_ % 7 - 2) / 4 for id_ in range(2000)))
    result = collect_sorted_rows(
        with_running_total(df, ["id"], "value").drop("id", "value")
    )
    assert result == [
        (n, total, running_totals[-1])
        for n, total in enumerate(running_totals, start=1)
    ]


def test_lower_medians(spark):
    rng = random.Random(1)
    values = {
        key: [rng.randrange(-50, 200) for _ in range(key**3)] for key in range(1, 12)
    }
    df = spark.createDataFrame(
        [(k, v) for k in values for v in values[k]], "k int, v int"
    )
    expected = [(key, median_low(group), len(group)) for key, group in values.items()]
    assert collect_sorted_rows(lower_medians(df, "k", "v", bucket_width=16)) == expected


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_edit_distance_join_finds_all_pairs_within_max_distance(spark):
    rng = random.Random(2)

    def generate_words(count):
        return {
            "".join(rng.choices("abé\U0001f381", k=rng.randrange(9)))
            for _ in range(count)
        }

    texts = generate_words(400)
    names = generate_words(60)
    matches_df = edit_distance_join(
        spark.createDataFrame([(word,) for word in texts], "text string"),
        "text",
        spark.createDataFrame([(word,) for word in names], "name string"),
        "name",
        max_distance=2,
    )
    pairs = (
        (text, name, edit_distance(text, name)) for text in texts for name in names
    )
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )


def test_cooccurrence_counts_pairs_across_bitset_words(spark):
    rng = random.Random(3)
    baskets = [rng.choices(range(150), k=rng.randrange(1, 9)) for _ in range(300)] + [
        range(150)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(set(basket)), 2)
    )
    result_df = cooccurrence(
        spark.createDataFrame(basket_items, "g int, item bigint"), "g", "item"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(9999, leaf) for leaf in range(3000, 8000)],
        *[(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)],
        (-1, -1),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    roots = compute_connected_components(edges)
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_as_of_join_matches_latest_state_at_or_before_event_time(spark):
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 9), ("b", 1), ("c", 1)], ["k", "t"]
    )
    states_df = spark.createDataFrame(
        [("a", None, "first"), ("a", 5, "second"), ("a", 7, None), ("b", 2, "late")],
        "k string, since int, v string",
    )
    assert collect_sorted_rows(
        joins.as_of_join(events_df, states_df, "k", at="t", since="since")
    ) == [
        ("a", 1, "first"),
        ("a", 5, "second"),
        ("a", 9, None),
        ("b", 1, None),
        ("c", 1, None),
    ]


def test_scd2_creates_versions_only_when_tracked_columns_change(spark):
    changes_df = spark.createDataFrame(
        [
            ("a", 1, None, "north", "old"),
            ("a", 2, 1, "north", "new"),
            ("a", 3, 2, "east", "outvoted"),
            ("a", 3, 3, None, "moved"),
            ("a", 3, 3, None, "moved"),
            ("a", 4, 4, "north", "back"),
        ],
        "k string, day int, seq int, place string, note string",
    )
    versions_df = build_scd2_versions(changes_df, "k", "day", "seq", ["place"])
    assert collect_sorted_rows(
        versions_df, "version", "valid_from", "valid_to", "place", "note"
    ) == [
        (1, 1, 3, "north", "new"),
        (2, 3, 4, None, "moved"),
        (3, 4, None, "north", "back"),
    ]


def test_only_dataframes_known_to_be_small_are_broadcast(spark):
    assert joins.is_small(spark.range(1000))
    assert not joins.is_small(spark.range(10**9))
    assert not joins.is_small(spark.createDataFrame([(1,)], "unknown_size int"))
