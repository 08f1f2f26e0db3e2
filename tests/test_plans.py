"""Test the physical plan properties that scalability depends on."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starsouk import schema
from starsouk.analytics.extracts import order_details
from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.spellings import city_suggestions_from_sources
from starsouk.model import marts, slices
from starsouk.model.star import open_star_schema
from starsouk.operators import joins
from starsouk.plans.orders import append_orders, load_fact, rekey_orders
from starsouk.sources import feeds
from starsouk.sources.extracts import write_csv
from starsouk.sources.locations import Sources
from starsouk.storage import warehouse as warehouse_module
from starsouk.streaming import inbox
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_feeds,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("mart", schema.MARTS, ids=lambda mart: mart.name)
def test_marts_avoid_python_udfs_and_use_equi_joins(spark, small_dir, plan_of, mart):
    plan = plan_of(marts.MART_DEFINITIONS[mart](open_star_schema(spark, small_dir)))
    assert not re.search("Python|Cartesian|NestedLoop|Expand.*id_commande", plan)
    assert re.search(r"\[id_commande#\d+\].*row_number\(\), 1, Partial", plan)


def test_monthly_mart_prunes_columns_and_avoids_redundant_parsing(
    spark, small_dir, plan_of
):
    plan = plan_of(marts.monthly_performance(open_star_schema(spark, small_dir)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert not re.search("livraison|id_produit|mode_paiement|id_livreur", read_schema)
    assert plan.count("find_in_set") == 1


@pytest.mark.usefixtures("many_partitions")
def test_product_join_does_not_force_broadcast(spark, small_dir, plan_of):
    plan = plan_of(marts.category_performance(open_star_schema(spark, small_dir)))
    assert re.search(r"SortMergeJoin\nLeft keys \[1\]: \[id_produit", plan)


@pytest.mark.usefixtures("many_partitions")
def test_csv_city_lookup_does_not_shuffle_orders(spark, small_dir, tmp_path, plan_of):
    sources = Sources(spark, small_dir)
    write_csv(sources.open(feeds.CITIES), feeds.CITIES, f"{tmp_path}/raw_cities.csv")
    gazetteer = Gazetteer.of(Sources(spark, tmp_path))
    plan = plan_of(gazetteer.locate(sources.open(feeds.ORDERS), "ville_livraison"))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\) Exchange\nInput.*id_commande", plan)


def test_month_slice_uses_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, warehouse, plan_of
):
    load_fact(warehouse, Sources(spark, odd_dir))
    fact_df = warehouse.read(schema.FACT_ORDERS, hidden=True)
    plan = plan_of(fact_df.filter(slices.in_month(2025, 3)).filter("id_client = 'C1'"))
    assert re.search(r"PartitionFilters: .*periode#\d+ = 202503", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(id_client,C1\)", plan)
    assert fact_df.filter(slices.in_month(2018, 12)).count() == 1


def count_shuffles_with_column(column, plan):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


@pytest.mark.usefixtures("many_partitions")
def test_order_details_does_not_shuffle_dimension_attributes_with_orders(
    spark, odd_dir, plan_of
):
    details_df = order_details(open_star_schema(spark, odd_dir))
    plan = plan_of(details_df)
    order_shuffles = re.findall(r"\) Exchange\nInput .*\bmode_paiement#.*", plan)
    assert order_shuffles and not re.search(
        "nom_produit|nom_jour|region_admin", "".join(order_shuffles)
    )
    assert not re.search(r"SortMergeJoin.*\nLeft keys .*(id_client|id_produit)", plan)
    assert_same_rows(details_df, run_reference_sql(odd_dir, "order_details"))


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.mark.usefixtures("many_partitions")
def test_fact_load_shuffles_full_order_rows_twice(
    spark, odd_dir, warehouse, written_plans
):
    load_fact(warehouse, Sources(spark, odd_dir))
    assert (
        sum(count_shuffles_with_column("mode_paiement", plan) for plan in written_plans)
        == 2
    )


@pytest.fixture
def full_files(monkeypatch):
    """Lower the minimum number of rows per output file to one."""
    monkeypatch.setattr(warehouse_module, "MIN_FILE_ROWS", 1)


@pytest.mark.usefixtures("many_partitions", "full_files")
@pytest.mark.parametrize("is_broadcast", [True, False])
def test_rekeying_does_not_shuffle_unchanged_orders(
    spark, warehouse, tmp_path, written_plans, monkeypatch, is_broadcast
):
    source_dir = write_feeds(
        tmp_path / "feeds",
        raw_customers=[{"email": "one@shop.example"}] * 2,
        raw_orders=[
            {"id_client": customer_id} for customer_id in ("C1", "C2", "C9", None)
        ],
    )
    load_fact(warehouse, Sources(spark, source_dir))
    if not is_broadcast:
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    rekey_orders(warehouse, Sources(spark, source_dir))

    plan = written_plans[-1]
    assert count_shuffles_with_column("mode_paiement", plan) == (
        0 if is_broadcast else 1
    )
    assert is_broadcast or re.search(
        r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi", plan
    )
    fact_df = warehouse.read(schema.FACT_ORDERS, hidden=True)
    assert collect_sorted_rows(fact_df, "id_fait", "id_client", "old_id_client") == [
        (1, "C1", None),
        (2, "C1", "C2"),
        (3, "C9", None),
        (4, "", None),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_large_batch_does_not_shuffle_full_history(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    history_df = spark.range(200_000).selectExpr("string(id) AS id", "id AS stored")
    batch_df = spark.range(195_000, 205_000).selectExpr("string(id) AS id")
    matches_df = joins.filter_by_keys(history_df, batch_df, "id")
    assert re.search(
        r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi", plan_of(matches_df)
    )
    assert collect_sorted_rows(matches_df, "stored") == [
        (n,) for n in range(195_000, 200_000)
    ]
    assert joins._apply_bloom_filter(history_df, batch_df, ("id",)).count() < 5100
