"""Test that streaming jobs match batch results regardless of micro-batch boundaries or failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsouk.plans.orders import append_orders
from starsouk.schema import FACT_ORDERS, REJECTED_ORDERS
from starsouk.sources import feeds
from starsouk.streaming import summaries
from starsouk.streaming.inbox import read_feed_stream, for_each_batch, replay
from starsouk.streaming.queries import stream_catalog_upsert, stream_customer_history
from starsouk.streaming.tables import ingest_orders
from tests.odd_rows import rows_with_values
from tests.support import (
    FailingWarehouse,
    assert_same_rows,
    make_feed_df,
    make_feed_table,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(tmp_path):
    path = tmp_path / "inbox"
    path.mkdir()
    return path


def write_order_batch(inbox, *rows):
    pq.write_table(
        make_feed_table(feeds.ORDERS, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def test_streamed_customer_history_matches_batch_merge(spark, folder):
    streamed = stream_customer_history(spark, folder).toArrow()
    expected = run_reference_sql(folder, "customer_history")
    assert_same_rows(streamed.drop("sk_client"), expected.drop("sk_client"))

    initial_row_count = run_reference_sql(folder, "first_accounts").num_rows
    keys, expected_keys = (
        collect_sorted_rows(table, "sk_client", "id_client")
        for table in (streamed, expected)
    )
    assert keys[:initial_row_count] == expected_keys[:initial_row_count]
    assert len(dict(keys)) == len(keys)


def test_replay_emits_three_consecutive_micro_batches(spark, warehouse):
    batches = {}

    def record_batch(batch_df, batch_id):
        batches[batch_id] = [
            line_no for (line_no,) in collect_sorted_rows(batch_df, "line_no")
        ]

    def start_query(inbox):
        return for_each_batch(
            warehouse, read_feed_stream(spark, feeds.ORDERS, inbox), "job", record_batch
        )

    replay(make_feed_df(spark, feeds.ORDERS, [{}] * 9), "line_no", start_query)
    assert batches == {0: [1, 2, 3], 1: [4, 5, 6], 2: [7, 8, 9]}


def test_partially_written_batch_is_counted_once_on_retry(warehouse, inbox):
    def run_stream(target):
        summary = summaries.MonthlyPerformance(target)
        summary.start(str(inbox)).awaitTermination()
        return collect_sorted_rows(
            target.read(summary.table), "mois", "nb_commandes", "nb_clients_actifs"
        )

    write_order_batch(
        inbox,
        {"id_commande": "A"},
        {"id_commande": "B", "id_client": "C2", "quantite": "0"},
    )
    assert run_stream(warehouse) == [(1, 1, 1)]

    write_order_batch(
        inbox,
        {"id_commande": "B"},
        {"id_commande": "C"},
        {"id_commande": "D", "id_client": "C2"},
        {"id_commande": "E", "date_commande": "2025-02-01"},
    )
    with pytest.raises(StreamingQueryException):
        run_stream(FailingWarehouse(warehouse, summaries.MonthlyPerformance.table))
    warehouse.compact(summaries.MONTHLY_CUSTOMERS)
    assert run_stream(warehouse) == [(1, 3, 2), (2, 1, 1)]


def test_fact_stream_resumes_and_deduplicates_against_batch_loads(
    spark, warehouse, gazetteer, inbox
):
    def run_stream(target):
        ingest_orders(target, str(inbox), gazetteer).awaitTermination()

    batch_df = make_feed_df(spark, feeds.ORDERS, rows_with_values("id_commande", "A"))
    append_orders(warehouse, batch_df, gazetteer, 1)
    write_order_batch(
        inbox,
        *rows_with_values("id_commande", "A", "B"),
        {"id_commande": None, "quantite": "0"},
    )
    run_stream(warehouse)
    write_order_batch(inbox, *rows_with_values("id_commande", "", "B", "A", "C", "C"))
    with pytest.raises(StreamingQueryException):
        run_stream(FailingWarehouse(warehouse, FACT_ORDERS))
    run_stream(warehouse)

    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_ORDERS), "id_fait", "id_commande"
    )
    assert fact_rows == [(1, "A"), (2, "B"), (3, "C")]
    assert warehouse.read(REJECTED_ORDERS).count() == 6


def test_running_stream_quarantines_late_orders(spark, warehouse, gazetteer, inbox):
    summary = summaries.DailyCitySales(warehouse, gazetteer)
    rows = [{"date_commande": "2025-01-09"}, {"date_commande": "2025-01-08"}]
    write_order_batch(inbox, *rows)
    query = summary.start(str(inbox), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    replayed_df = make_feed_df(spark, feeds.ORDERS, rows)
    summary.add_batch(replayed_df, replayed_df.limit(0), 0)

    assert collect_sorted_rows(
        warehouse.read(summaries.LATE_ORDERS), "id_commande"
    ) == [("O2",)]
    metrics = collect_sorted_rows(
        warehouse.read(summary.table), "id_temps", "nb_commandes", "late_orders"
    )
    assert metrics == [(20250108, 0, 1), (20250109, 1, 0)]


def test_duplicate_file_in_same_batch_is_counted_once(warehouse, gazetteer, inbox):
    for _ in range(2):
        write_order_batch(
            inbox, {"id_commande": "A"}, {"id_commande": "B", "received_at": None}
        )
    jobs = [
        summaries.MonthlyPerformance(warehouse),
        summaries.DailyCitySales(warehouse, gazetteer),
        summaries.OrderQuality(warehouse),
    ]
    summary_queries = [job.start(str(inbox)) for job in jobs]
    for query in (*summary_queries, ingest_orders(warehouse, str(inbox), gazetteer)):
        query.awaitTermination()

    assert collect_sorted_rows(
        warehouse.read(FACT_ORDERS), "id_fait", "id_commande"
    ) == [(1, "A"), (2, "B")]
    monthly_df, daily_df, quality_df = (warehouse.read(job.table) for job in jobs)
    assert (
        collect_sorted_rows(monthly_df, "nb_commandes")
        == collect_sorted_rows(daily_df, "nb_commandes")
        == [(2,)]
    )
    assert (
        collect_sorted_rows(quality_df, "rows_in", "duplicates", "rows_out")
        == [(2, 1, 1)] * 2
    )


def test_max_files_splits_backlog_into_micro_batches(spark, warehouse, inbox):
    for _ in range(5):
        write_order_batch(inbox, {})
    batch_sizes = []
    stream_df = read_feed_stream(spark, feeds.ORDERS, str(inbox), max_files=2)
    query = for_each_batch(
        warehouse,
        stream_df,
        "job",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert batch_sizes == [2, 2, 1]
