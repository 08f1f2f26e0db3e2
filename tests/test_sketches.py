"""Test that approximate aggregates match the exact values within their error bounds."""

import pytest

from starsouk.analytics.queries import approx_active_customers, approx_basket_quantiles
from tests.support import collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_three_percent(spark, folder):
    estimated = collect_sorted_rows(approx_active_customers(spark, folder))
    exact = collect_sorted_rows(run_reference_sql(folder, "exact_active_customers"))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03
    )
