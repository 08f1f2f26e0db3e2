"""Test table storage: column resolution by name, atomic writes, upserts, staging and the SQL catalog."""

import os
import shutil
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql.functions import explode, lit

from starsouk.storage import warehouse as warehouse_module
from starsouk.storage.catalog import Namespace
from starsouk.storage.scratch import materialize, staging
from starsouk.storage.table import Layout, Table
from starsouk.storage.warehouse import Warehouse
from tests.support import SimulatedWriteError, FailingWarehouse, collect_sorted_rows

EVENTS = Table(
    "events",
    {"id": "bigint", "note": "varchar(5)", "flag": "smallint"},
    primary_key="id",
    defaults={"flag": "0"},
    hidden={"tens": "int"},
    layout=Layout("tens", "id div 10", sort_by=("note",), bloom_filters=("id",)),
)
STATES = Table(
    "states", {"id": "bigint", "note": "string"}, primary_key="id", merge_key="id"
)


@pytest.fixture
def notes(spark):
    def make_notes_df(note, *ids):
        return (
            spark.range(1).select(lit(note), explode(lit(list(ids)))).toDF("note", "id")
        )

    return make_notes_df


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.exists(EVENTS) and warehouse.highest_key(EVENTS) == 0
    assert [dtype for _, dtype in warehouse.read(EVENTS).dtypes] == [
        "bigint",
        "string",
        "smallint",
    ]
    assert warehouse.read(EVENTS).isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.require(EVENTS)


def test_append_resolves_columns_by_name_and_is_idempotent_per_label(warehouse, notes):
    warehouse.append(
        EVENTS, notes("a", 1, 12).selectExpr("*", "1 AS unlisted"), "first"
    )
    warehouse.append(EVENTS, notes("b", 2), "second")
    warehouse.append(EVENTS, notes("b", 2), "second")
    assert collect_sorted_rows(warehouse.read(EVENTS)) == [
        (1, "a", 0),
        (2, "b", 0),
        (12, "a", 0),
    ]
    assert collect_sorted_rows(warehouse.read(EVENTS, without="first")) == [(2, "b", 0)]
    assert warehouse.highest_key(EVENTS) == 12
    with pytest.raises(ValueError, match="required"):
        warehouse.append(EVENTS, notes("c", 3).drop("id"), "third")
    with pytest.raises(ValueError, match="label"):
        warehouse.append(EVENTS, notes("c", 3), "../elsewhere")


def test_bloom_filters_are_sized_per_file(warehouse, notes):
    warehouse.replace(EVENTS, notes("a", 1, 2, 3))
    (file_uri,) = warehouse.read(EVENTS).inputFiles()
    bloom_filter_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{urlparse(file_uri).path}') "
        "WHERE bloom_filter_length BETWEEN 1 AND 4096"
    )
    assert bloom_filter_columns.fetchall() == [("id",)]


def test_bloom_filter_columns_are_not_dictionary_encoded(warehouse, notes):
    warehouse.replace(EVENTS, notes("a", *[1] * 100))
    (file_uri,) = warehouse.read(EVENTS).inputFiles()
    dictionary_encoded_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{urlparse(file_uri).path}') "
        "WHERE encodings LIKE '%DICTIONARY%' ORDER BY 1"
    )
    assert dictionary_encoded_columns.fetchall() == [("flag",), ("note",)]


def test_failed_write_is_never_visible(warehouse, notes):
    warehouse.replace(STATES, notes("old", 1))
    with pytest.raises(SimulatedWriteError):
        FailingWarehouse(warehouse, STATES).replace(STATES, notes("half", 2))
    snapshot_df = warehouse.read(STATES)
    warehouse.replace(STATES, snapshot_df.selectExpr("id", "'new' AS note"))

    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(warehouse.read(STATES)) == [(1, "new")]
    assert [write.number for write in warehouse.obsolete_writes(STATES)] == [1, 2]


def test_upserts_replace_all_rows_per_key_and_trigger_compaction(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", 2)
    warehouse.replace(STATES, notes("a", 1, 1, 2, 3))
    warehouse.upsert(STATES, notes("b", 1, 2, 2), "b")
    warehouse.upsert(STATES, notes("c", 2, 4), "c")
    assert collect_sorted_rows(warehouse.read(STATES)) == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
        (4, "c"),
    ]

    warehouse.upsert(STATES, notes("d", 3), "d")
    warehouse.upsert(STATES, notes("replayed", 1), "b")
    assert [write.mode for write in warehouse.live_writes(STATES)] == [
        "rewrite",
        "upsert",
    ]
    assert collect_sorted_rows(warehouse.read(STATES)) == [
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, "c"),
    ]


def test_sql_catalog_reflects_every_write_atomically(
    spark, tmp_path, notes, monkeypatch
):
    root = os.path.relpath(tmp_path / "l'entrepôt 1")
    Warehouse(spark, root).expose("shop", [EVENTS, STATES])
    assert spark.table("shop.events").isEmpty() and spark.table("shop.states").isEmpty()
    assert (
        spark.table("shop.events_writes").schema["flag"].metadata["CURRENT_DEFAULT"]
        == "0"
    )

    warehouse = Warehouse(spark, root)
    for table in (EVENTS, STATES):
        warehouse.replace(table, notes("a", 1, 12))
    assert collect_sorted_rows(spark.table("shop.events"), "id") == [(1,), (12,)]

    original_sql, snapshots = spark.sql, set()

    def run_sql_and_record_snapshot(statement):
        result_df = original_sql(statement)
        snapshots.add(tuple(collect_sorted_rows(spark.table("shop.events"), "id")))
        return result_df

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_and_record_snapshot)
        warehouse.replace(EVENTS, notes("b", 2))
    assert snapshots == {((1,), (12,)), ((2,),)}

    warehouse.append(EVENTS, notes("c", 3), "more")
    warehouse.upsert(STATES, notes("b", 1, 5), "more")
    warehouse.upsert(STATES, notes("c", 5), "most")
    assert collect_sorted_rows(spark.table("shop.events"), "id", "note") == [
        (2, "b"),
        (3, "c"),
    ]
    assert collect_sorted_rows(spark.table("shop.states")) == [
        (1, "b"),
        (5, "c"),
        (12, "a"),
    ]
    assert collect_sorted_rows(warehouse.read(EVENTS, without="more"), "id") == [(2,)]


def test_write_referenced_by_catalog_is_not_obsolete(
    spark, warehouse, notes, monkeypatch
):
    def raise_write_error(*_):
        raise SimulatedWriteError

    warehouse.expose("behind", [STATES])
    warehouse.replace(STATES, notes("old", 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedWriteError):
        patch.setattr(Namespace, "show", raise_write_error)
        warehouse.replace(STATES, notes("new", 1), "second")
    assert warehouse.obsolete_writes(STATES) == []
    assert warehouse.skips(STATES, "second")
    assert collect_sorted_rows(spark.table("behind.states")) == [(1, "new")]
    assert [write.number for write in warehouse.obsolete_writes(STATES)] == [1]


def test_obsolete_writes_are_safe_to_delete(spark, warehouse, notes, tmp_path):
    warehouse.replace(EVENTS, notes("a", 1, 99), "build")
    warehouse.append(EVENTS, notes("b", 2), "more")
    warehouse.rewrite(EVENTS, warehouse.read(EVENTS).filter("id < 99"), "pruned")
    obsolete_dirs = [
        os.path.basename(write.path) for write in warehouse.obsolete_writes(EVENTS)
    ]
    assert len(obsolete_dirs) == 2

    def copy_warehouse(dir_name, *exclude_patterns):
        ignore_fn = shutil.ignore_patterns(*exclude_patterns)
        return Warehouse(
            spark,
            shutil.copytree(
                tmp_path / "warehouse", tmp_path / dir_name, ignore=ignore_fn
            ),
        )

    without_obsolete = copy_warehouse("cleaned", *obsolete_dirs)
    without_summary = copy_warehouse("bare", "*summary*")
    assert without_summary.obsolete_writes(EVENTS) == []
    for warehouse_copy in (without_obsolete, without_summary):
        assert warehouse_copy.labels(EVENTS) == ["build", "more", "pruned"]
        assert warehouse_copy.highest_key(EVENTS) == 99
        assert collect_sorted_rows(warehouse_copy.read(EVENTS), "id") == [(1,), (2,)]


def test_highest_key_does_not_scan_data_files(warehouse, notes, monkeypatch):
    for batch_id in range(20):
        warehouse.append(EVENTS, notes("a", 50 - batch_id), f"batch-{batch_id}")
    monkeypatch.delattr(Warehouse, "_scan")
    assert warehouse.highest_key(EVENTS) == 50


def test_publishing_does_not_overwrite_existing_managed_table(spark, warehouse, notes):
    spark.sql("CREATE SCHEMA taken")
    notes("theirs", 1).write.saveAsTable("taken.states")
    warehouse.replace(STATES, notes("ours", 2))
    with pytest.raises(ValueError, match="data of its own"):
        warehouse.expose("taken", [STATES])
    assert collect_sorted_rows(spark.table("taken.states")) == [("theirs", 1)]


def test_staging_deletes_only_files_created_in_its_context(spark):
    def get_first_file_path(df):
        return urlparse(df.inputFiles()[0]).path

    outside_path = get_first_file_path(materialize(spark.range(3)))
    with pytest.raises(SimulatedWriteError), staging():
        inside_path = get_first_file_path(materialize(spark.range(3)))
        assert os.path.exists(inside_path)
        raise SimulatedWriteError
    assert os.path.exists(outside_path) and not os.path.exists(inside_path)
