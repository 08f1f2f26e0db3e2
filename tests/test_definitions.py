"""Check that each query expressible in SQL returns the same rows as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsouk.definitions import definition_names
from starsouk.model.calendar import build_date_dimension
from starsouk.registry import discover_queries
from starsouk.sources.feeds import ALL_FEEDS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_feeds,
)

QUERIES = discover_queries()

DEFINITIONS = {
    **{name: name for name in QUERIES if name in definition_names()},
    "approx_frequent_keys": "frequent_keys",
    "customer_scd2_merge": "customer_history",
    "fact_incremental_append": "appended_fact",
    "fact_layout_slices": "fact_slices",
    "product_scd1_upsert": "upserted_products",
    "rekey_orphan_orders": "rekeyed_orders",
    "stream_daily_city_sales": "daily_city_sales",
    "stream_monthly_performance": "monthly_performance",
    "stream_order_quality": "order_quality",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the Spark queries for the selected test cases concurrently, since each is small."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["feeds"]),
        )
        for item in request.session.items
        if item.function is test_query_matches_its_definition
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("feeds", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_its_definition(results, request, name, feeds):
    data_dir = request.getfixturevalue(feeds)
    expected = run_reference_sql(data_dir, DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name, data_dir].result(), expected)


def test_date_dimension_matches_its_definition(spark, odd_dir):
    assert_same_rows(
        build_date_dimension(spark), run_reference_sql(odd_dir, "dim_date")
    )


@pytest.mark.parametrize(
    ("name", "size"),
    [
        ("extract_sources", 37),
        ("fact_layout_slices", 10),
        ("fact_referential_integrity", 4),
    ],
)
def test_fixed_size_reports_return_zeros_for_empty_feeds(spark, tmp_path, name, size):
    data_dir = write_feeds(tmp_path, **{feed.name: [] for feed in ALL_FEEDS})
    rows = collect_sorted_rows(QUERIES[name](spark, data_dir))
    values = [value for row in rows if "dim_temps" not in row for value in row]
    assert len(rows) == size
    assert not any(value for value in values if not isinstance(value, str))
