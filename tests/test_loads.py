"""Test that incremental loads stay correct when rerun, applied out of order or interrupted."""

from datetime import date, datetime

import pytest

from starsouk import schema
from starsouk.plans import customers, orders, products
from starsouk.sources import feeds
from starsouk.sources.locations import DEFAULT_RUN_DATE, Sources
from tests.odd_rows import catalog, rows_with_values, make_order_csv
from tests.support import (
    SimulatedWriteError,
    FailingWarehouse,
    make_feed_df,
    collect_sorted_rows,
    write_feeds,
)


@pytest.fixture
def sources(spark, tmp_path):
    """Return sources with customers C1 and C2, products P1 and P2, and orders O1 and O2."""
    return Sources(spark, write_feeds(tmp_path / "feeds"))


def test_interrupted_order_load_completes_on_retry(spark, warehouse, gazetteer):
    def load_orders(target, load_no, rows):
        orders.append_orders(
            target, make_feed_df(spark, feeds.ORDERS, rows), gazetteer, load_no
        )

    load_orders(
        warehouse, 1, [{"id_commande": "A"}, {"id_commande": "B", "quantite": "0"}]
    )
    second_batch = [
        *rows_with_values("id_commande", "A", "B", "C"),
        {"id_commande": "D", "prix_unitaire": "x"},
    ]
    with pytest.raises(SimulatedWriteError):
        load_orders(FailingWarehouse(warehouse, schema.FACT_ORDERS), 2, second_batch)
    load_orders(warehouse, 2, second_batch)
    load_orders(warehouse, 2, second_batch)

    assert collect_sorted_rows(
        warehouse.read(schema.REJECTED_ORDERS), "id_commande", "reason"
    ) == [
        ("A", "duplicate"),
        ("B", "bad_quantity"),
        ("B", "duplicate"),
        ("D", "bad_price"),
    ]
    load_orders(warehouse, 3, second_batch)
    fact_df = warehouse.read(schema.FACT_ORDERS, hidden=True)
    assert collect_sorted_rows(fact_df, "id_fait", "id_commande", "load_no") == [
        (1, "A", 1),
        (2, "C", 2),
    ]


def test_spark_job_count_does_not_grow_with_load_history(spark, warehouse, gazetteer):
    sc, job_counts = spark.sparkContext, []
    for load_no in range(1, 21):
        batch_df = make_feed_df(
            spark, feeds.ORDERS, rows_with_values("id_commande", "O1", f"O{load_no}")
        )
        job_group = f"{warehouse.root}-{load_no}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            orders.append_orders(warehouse, batch_df, gazetteer, load_no)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))

    assert 0 < job_counts[-1] <= max(job_counts[:5])
    fact_rows = collect_sorted_rows(
        warehouse.read(schema.FACT_ORDERS), "id_fait", "id_commande"
    )
    assert sorted(fact_rows) == [(number, f"O{number}") for number in range(1, 21)]
    assert (
        collect_sorted_rows(warehouse.read(schema.REJECTED_ORDERS), "reason")
        == [("duplicate",)] * 20
    )


def test_reloading_files_with_new_load_number_adds_no_rows(
    spark, warehouse, sources, gazetteer
):
    orders.load_fact(warehouse, sources)
    files_df = make_feed_df(
        spark,
        feeds.ORDER_FILES,
        rows_with_values("content", make_order_csv("O2", "new")),
    )
    for load_no in (1, 2):
        orders.append_order_files(warehouse, files_df, gazetteer, load_no)
    fact_rows = collect_sorted_rows(
        warehouse.read(schema.FACT_ORDERS), "id_fait", "id_commande"
    )
    assert fact_rows == [(1, "O1"), (2, "O2"), (3, "new")]


def test_rekeying_changes_only_customer_ids(spark, warehouse, odd_dir):
    sources = Sources(spark, odd_dir)
    orders.load_fact(warehouse, sources)
    before_df = warehouse.read(schema.FACT_ORDERS)
    orders.rekey_orders(warehouse, sources)
    after_df = warehouse.read(schema.FACT_ORDERS)
    assert collect_sorted_rows(after_df.drop("id_client")) == collect_sorted_rows(
        before_df.drop("id_client")
    )
    assert collect_sorted_rows(after_df.exceptAll(before_df), "id_client") == [
        ("newer",)
    ]


def test_late_arriving_changes_split_and_remove_scd2_versions(
    spark, warehouse, sources, gazetteer
):
    def merge_updates(target, label, *rows):
        updates_df = make_feed_df(spark, feeds.CUSTOMER_UPDATES, rows)
        customers.merge_customer_updates(
            target, updates_df, gazetteer, DEFAULT_RUN_DATE, label
        )
        history_df = warehouse.read(schema.DIM_CUSTOMER).filter("id_client = 'C1'")
        return collect_sorted_rows(
            history_df, "version", "sk_client", "ville", "nom", "date_fin_validite"
        )

    may, june = date(2026, 5, 10), date(2026, 6, 1)
    name_update = {"update_id": 2, "change_date": june, "nom": "autre"}
    city_update = {"update_id": 1, "change_date": may, "ville": "v2", "nom": "nom1"}
    customers.load_customers(warehouse, sources)

    assert merge_updates(warehouse, "a", name_update) == [
        (1, 1, "Ville 1", "Autre", None)
    ]
    with pytest.raises(SimulatedWriteError):
        merge_updates(
            FailingWarehouse(warehouse, schema.DIM_CUSTOMER), "b", city_update
        )
    split_versions = [
        (1, 1, "Ville 1", "Nom1", may),
        (2, 3, "Ville 2", "Nom1", june),
        (3, 4, "Ville 1", "Autre", None),
    ]
    assert merge_updates(warehouse, "b", city_update) == split_versions
    assert merge_updates(warehouse, "c", city_update, name_update) == split_versions
    city_reversal = {"update_id": 3, "change_date": may}
    assert merge_updates(warehouse, "d", city_reversal) == [
        (1, 1, "Ville 1", "Autre", None)
    ]

    customers.load_customers(warehouse, sources)
    assert merge_updates(warehouse, "a", city_update) == [
        split_versions[0],
        (2, 3, "Ville 2", "Nom1", None),
    ]


def make_catalog_file_df(spark, day, *records):
    file_row = {"content": catalog(*records), "received_at": datetime(2026, 6, day)}
    return make_feed_df(spark, feeds.CATALOG_FILES, [file_row])


def read_stored_products(warehouse):
    return collect_sorted_rows(
        warehouse.read(schema.DIM_PRODUCT), "sk_produit", "id_produit", "nom_produit"
    )


def test_older_catalog_file_does_not_overwrite_newer_records(spark, warehouse, sources):
    products.load_products(warehouse, sources)
    newer_df = make_catalog_file_df(
        spark, 2, {"id_produit": "P1"}, {"id_produit": "Z", "nom": "newer"}
    )
    older_df = make_catalog_file_df(
        spark, 1, {"id_produit": "A"}, {"id_produit": "Z", "nom": "older"}
    )
    for label, files_df in {"a": newer_df, "b": older_df, "c": newer_df}.items():
        products.upsert_catalog(warehouse, files_df, label)
    assert read_stored_products(warehouse) == [
        (1, "P1", None),
        (2, "P2", "Produit 2"),
        (3, "Z", "newer"),
        (4, "A", None),
    ]


def test_replace_catalog_is_atomic_and_idempotent(spark, warehouse, sources):
    products.load_products(warehouse, sources)
    files_df = make_catalog_file_df(spark, 1, {"id_produit": "P2", "nom": "new"})
    with pytest.raises(SimulatedWriteError):
        products.replace_catalog(
            FailingWarehouse(warehouse, schema.DIM_PRODUCT), files_df, "a"
        )
    assert read_stored_products(warehouse) == [
        (1, "P1", "Produit 1"),
        (2, "P2", "Produit 2"),
    ]
    for label in "ab":
        products.replace_catalog(warehouse, files_df, label)
        assert read_stored_products(warehouse) == [
            (1, "P1", "Produit 1"),
            (2, "P2", "new"),
        ]


def test_order_load_fails_on_missing_line_number(spark, warehouse, gazetteer):
    raw_df = make_feed_df(spark, feeds.ORDERS, [{}, {"line_no": None}])
    with pytest.raises(Exception, match="has no line_no"):
        orders.append_orders(warehouse, raw_df, gazetteer, 1)
    assert not warehouse.exists(schema.FACT_ORDERS)


def test_first_merge_writes_only_changed_and_duplicate_ids(
    spark, warehouse, gazetteer, caplog
):
    raw_df = make_feed_df(spark, feeds.CUSTOMERS, [{}, {}, {"id_client": "C2"}, {}, {}])
    customers.store_customers(warehouse, raw_df, gazetteer, DEFAULT_RUN_DATE)
    rows = rows_with_values("change_date", date(2026, 6, 1), None, DEFAULT_RUN_DATE)
    updates_df = make_feed_df(spark, feeds.CUSTOMER_UPDATES, rows)
    with caplog.at_level("INFO", "starsouk"):
        for _ in range(2):
            customers.merge_customer_updates(
                warehouse, updates_df, gazetteer, DEFAULT_RUN_DATE, "a"
            )

    initial_write, merge_write = warehouse.live_writes(schema.DIM_CUSTOMER)
    assert (initial_write.mode, merge_write.mode) == ("replace", "upsert")
    assert collect_sorted_rows(spark.read.parquet(merge_write.path), "sk_client") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(warehouse.read(schema.DIM_CUSTOMER), "sk_client") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    for message in ("missing_date=1", "before_extract=1", "a is already in dim_client"):
        assert message in caplog.text
