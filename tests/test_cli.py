"""End-to-end CLI tests covering the initial build, daily loads and reporting."""

from datetime import date

from starsouk import schema
from starsouk.cli import main
from starsouk.streaming.summaries import ORDER_QUALITY
from tests.odd_rows import catalog, make_order_csv
from tests.support import collect_sorted_rows, write_feeds


def test_build_load_and_query_end_to_end(spark, warehouse, tmp_path, capsys):
    city_update = {"change_date": date(2026, 6, 1), "ville": "Ville 2"}
    feeds_dir = write_feeds(tmp_path / "feeds", customer_updates=[city_update])
    (tmp_path / "june.csv").write_text(make_order_csv("O1", "june"))
    (tmp_path / "july.csv").write_text(make_order_csv("july"))
    (tmp_path / "new.json").write_text(catalog({"id_produit": "P9"}))
    warehouse_args = ["--warehouse", warehouse.root]
    job_args = [*warehouse_args, "--sources", feeds_dir]
    load_args = [*job_args, "--load-no", "1"]
    commands = [
        ["build", *job_args, "--run-date", "2026-04-30"],
        ["publish", *warehouse_args, "--namespace", "daily"],
        ["append-orders", *load_args, "--source", f"raw_orders={tmp_path}/june.csv"],
        [
            "append-order-files",
            *load_args,
            "--source",
            f"order_files={tmp_path}/july.csv",
        ],
        ["merge-customers", *load_args],
        [
            "upsert-catalog",
            *load_args,
            "--source",
            f"catalog_files={tmp_path}/new.json",
        ],
        ["rekey-orders", *job_args],
        ["compact", *warehouse_args],
        ["refresh-marts", *warehouse_args],
        ["stream", "quality", *job_args, "--inbox", f"{feeds_dir}/raw_orders*"],
        [
            "query",
            "customer_region_moves",
            "--data",
            warehouse.root,
            "--output",
            f"{tmp_path}/out",
        ],
        ["obsolete", *warehouse_args],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)

    monthly_df = spark.table(f"daily.{schema.MONTHLY_MART.name}")
    assert collect_sorted_rows(monthly_df, "annee", "nb_commandes") == [
        (2025, 2),
        (2026, 2),
    ]
    assert collect_sorted_rows(spark.table("daily.dim_produit"), "id_produit") == [
        ("P1",),
        ("P2",),
        ("P9",),
    ]
    assert collect_sorted_rows(warehouse.read(ORDER_QUALITY), "rows_in") == [(2,)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "to_region") == [
        ("Region 2",)
    ]
    assert "mv_perf_mensuelle/write=000000001" in capsys.readouterr().out


def test_failed_job_exits_with_error_status(spark, warehouse, tmp_path, caplog):
    assert (
        main(["build", "--warehouse", warehouse.root, "--sources", str(tmp_path)]) == 1
    )
    assert "has no raw_orders" in caplog.text
    assert not warehouse.exists(schema.DIM_DATE)


def test_build_fails_on_unclosed_quote(spark, warehouse, tmp_path, caplog):
    # The file is intentionally malformed.
    (tmp_path / "orders.csv").write_text(make_order_csv("A", '"B', "C"))
    job_args = [
        "--warehouse",
        warehouse.root,
        "--sources",
        write_feeds(tmp_path / "feeds"),
    ]
    assert (
        main(["build", *job_args, "--source", f"raw_orders={tmp_path}/orders.csv"]) == 1
    )
    assert "ends inside a quoted field" in caplog.text
    assert not warehouse.exists(schema.FACT_ORDERS)


def test_list_command_prints_queries(capsys):
    assert main(["list"]) == 0
    assert "monthly_performance" in capsys.readouterr().out
