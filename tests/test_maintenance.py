"""Test warehouse maintenance: incremental updates, repairs, settings and the data dictionary."""

import logging
from datetime import date, datetime

import pytest

from starsouk import schema
from starsouk.cleaning.spellings import city_suggestions_from_sources
from starsouk.cli import main
from starsouk.model import slices
from starsouk.plans import queries, update
from starsouk.quality.queries import reconcile_marts
from tests.odd_rows import catalog, rows_with_values, make_order_csv
from tests.support import collect_sorted_rows, write_feeds

INCREMENTAL_BATCH_METADATA = {"received_at": datetime(2026, 10, 1)}
INCREMENTAL_FEEDS = {
    "customer_updates": [
        {"change_date": date(2026, 8, 1)},
        {
            "change_date": date(2026, 6, 1),
            "ville": "Ville 2",
            **INCREMENTAL_BATCH_METADATA,
        },
        {"id_client": None, "change_date": date(2026, 6, 1)},
    ],
    "catalog_files": [
        {"content": catalog({"id_produit": "P3"}, {"nom": "no id"})},
        {
            "content": catalog({"id_produit": "P2", "categorie": "Other"}),
            **INCREMENTAL_BATCH_METADATA,
        },
        {"content": "{"},
    ],
    "order_files": [
        {"content": make_order_csv("O1", "A")},
        {"content": make_order_csv("A", "B"), **INCREMENTAL_BATCH_METADATA},
    ],
    "raw_orders": rows_with_values("id_produit", "P1", "P2"),
}


def test_redelivered_batch_is_ingested_and_logged_once(
    spark, warehouse, tmp_path, caplog
):
    job_args = [
        "--warehouse",
        warehouse.root,
        "--sources",
        write_feeds(tmp_path / "in", **INCREMENTAL_FEEDS),
    ]
    assert main(["build", *job_args, "--run-date", "2026-04-30"]) == 0
    with caplog.at_level(logging.INFO, "starsouk"):
        assert [
            main(["update", *job_args, "--load-no", load_no]) for load_no in "122"
        ] == [0, 0, 0]

    assert collect_sorted_rows(
        warehouse.read(schema.REJECTED_ORDERS), "id_commande"
    ) == [("A",), ("O1",)]
    rejected_products = collect_sorted_rows(
        warehouse.read(schema.REJECTED_PRODUCTS), "file_id", "reason"
    )
    assert rejected_products == [(1, "missing_id")]
    assert warehouse.read(schema.CUSTOMER_CHANGES).count() == 3
    assert caplog.text.count("Refused products file 3") == 1
    for message in (
        "orders skipped=2",
        "missing_id=1",
        "Stored 2 rows in fact_commandes (append, update-1)",
        "update-2 is already in fact_commandes",
    ):
        assert message in caplog.text


def test_build_accepts_date_format_and_calendar_options(spark, warehouse, tmp_path):
    shared_fields = {"email": "one@shop.example", "date_naissance": "30/4/1996"}
    source_dir = write_feeds(
        tmp_path / "in",
        raw_customers=[
            {**shared_fields, "date_inscription": day}
            for day in ("2/1/2024", "1/2/2024")
        ],
        raw_products=rows_with_values("date_creation", "Mar 05 2024", "2024-03-05"),
        raw_orders=rows_with_values("date_commande", "2026-02-18", "2016-06-01"),
    )
    warehouse_args = ["--warehouse", warehouse.root]
    options = [
        "--sources",
        source_dir,
        "--run-date",
        "2026-04-30",
        "--namespace",
        "local",
    ]
    options += ["--customer-dates", "d/M/yyyy", "--product-dates", "MMM d yyyy"]
    options += [
        "--calendar",
        "2016-01-01:2026-12-31",
        "--add-ramadan",
        "2026-02-18:2026-03-19",
    ]
    assert main(["build", *warehouse_args, *options]) == 0

    assert collect_sorted_rows(spark.table("local.dim_client"), "id_client", "age") == [
        ("C2", 30)
    ]
    creation_dates = collect_sorted_rows(
        spark.table("local.dim_produit"), "date_creation"
    )
    assert creation_dates == [(None,), (date(2024, 3, 5),)]
    monthly_rows = collect_sorted_rows(
        spark.table("local.mv_perf_mensuelle"), "annee", "est_ramadan"
    )
    assert monthly_rows == [(2016, 0), (2026, 1)]
    june_orders_df = warehouse.read(schema.FACT_ORDERS, hidden=True).filter(
        slices.in_month(2016, 6)
    )
    assert collect_sorted_rows(june_orders_df, "periode") == [(201606,)]
    assert collect_sorted_rows(
        reconcile_marts(spark, warehouse.root), "outside_calendar"
    ) == [(0,), (0,)]

    assert main(["revise-calendar", *warehouse_args]) == 0
    assert collect_sorted_rows(
        spark.table("local.mv_perf_mensuelle"), "annee", "est_ramadan"
    ) == [(2026, 0)]
    assert (
        main(
            ["revise-calendar", *warehouse_args, "--calendar", "2026-01-01:2025-01-01"]
        )
        == 1
    )
