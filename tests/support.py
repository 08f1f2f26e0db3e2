"""Shared test helpers. All people, addresses and orders generated here are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starsouk.definitions import render_definition
from starsouk.sources import feeds
from starsouk.sources.feeds import Feed
from starsouk.storage.table import Table
from starsouk.storage.warehouse import Warehouse

DEFAULT_RECEIVED_AT = datetime(2025, 1, 16, 9)

# One default row per feed; tests specify only the values they override.
DEFAULT_ROWS: dict[Feed, dict] = {
    feeds.ORDERS: {
        "received_at": DEFAULT_RECEIVED_AT,
        "id_commande": "O{n}",
        "id_client": "C1",
        "id_produit": "P1",
        "date_commande": "2025-01-15",
        "date_livraison": "2025-01-18",
        "quantite": "1",
        "prix_unitaire": "10",
        "statut": "livree",
        "mode_paiement": "carte",
        "ville_livraison": "Ville 1",
        "id_livreur": "L1",
    },
    feeds.CUSTOMERS: {
        "id_client": "C{n}",
        "nom": "Nom{n}",
        "prenom": "Prenom",
        "email": "c{n}@shop.example",
        "sexe": "f",
        "date_naissance": "1990-01-01",
        "ville": "Ville 1",
        "date_inscription": "2024-01-01",
        "canal_acquisition": "recherche",
    },
    feeds.PRODUCTS: {
        "id_produit": "P{n}",
        "nom": "Produit {n}",
        "categorie": "Jardin",
        "sous_categorie": "Pots",
        "marque": "Marque",
        "fournisseur": "Fournisseur",
        "prix_catalogue": "10",
        "origine_pays": "Pays",
        "date_creation": "2020-01-01",
        "actif": "true",
    },
    feeds.CITIES: {
        "code_ville": "V{n}",
        "nom_ville_standard": "Ville {n}",
        "province": "Province",
        "region_admin": "Region {n}",
        "zone_geo": "Zone",
        "population": "1000",
        "code_postal": "01000",
    },
    feeds.CITY_VARIANTS: {"base_ville": "ville 1", "variante": "vil"},
    feeds.SEASON_PERIODS: {"libelle": "Soldes"},
    feeds.CUSTOMER_UPDATES: {
        "received_at": DEFAULT_RECEIVED_AT,
        "id_client": "C1",
        "email": "c1@shop.example",
        "ville": "Ville 1",
        "segment": "Standard",
    },
    feeds.CATALOG_FILES: {"received_at": DEFAULT_RECEIVED_AT},
    feeds.ORDER_FILES: {"received_at": DEFAULT_RECEIVED_AT},
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_feed_table(feed: Feed, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from feed defaults and overrides, numbering the first column from 1."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in feed.types.items()}
    )

    def fill_defaults(n: int, row: Mapping) -> dict:
        defaults = {
            name: value.format(n=n) if isinstance(value, str) else value
            for name, value in DEFAULT_ROWS[feed].items()
        }
        return {schema.names[0]: n, **defaults, **row}

    return pa.Table.from_pylist(
        [fill_defaults(*row) for row in enumerate(rows, start=1)], schema
    )


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    """Return the output of :func:`make_feed_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_feed_table(feed, rows), feed.ddl)


def write_feeds(feeds_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write every feed as Parquet, using the given rows or two default rows if unspecified."""
    feeds_dir.mkdir(parents=True, exist_ok=True)
    for feed in DEFAULT_ROWS:
        table = make_feed_table(feed, rows.pop(feed.name, [{}, {}]))
        pq.write_table(table, feeds_dir / f"{feed.name}.parquet")
    assert not rows, f"unknown feeds {list(rows)}"
    return str(feeds_dir)


def open_duckdb(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed in the directory."""
    connection = duckdb.connect()
    for feed in DEFAULT_ROWS:
        connection.execute(
            f"CREATE VIEW {feed.name} AS FROM '{feeds_dir}/{feed.name}.parquet'"
        )
    return connection


def run_reference_sql(feeds_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the feeds in the directory."""
    return open_duckdb(feeds_dir).sql(render_definition(name)).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return tuple(
        (value is not None, str(type(value)), value) for value in non_float_values
    )


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; compare floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


class SimulatedWriteError(Exception):
    """Raised by :class:`FailingWarehouse` to simulate a write failure."""


class FailingWarehouse(Warehouse):
    """A warehouse test double whose writes to one table fail, leaving uncommitted data files."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.failing_table = table

    def save(self, table: Table, rows: DataFrame, path: str) -> None:
        if table is self.failing_table:
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.parquet(path)
            raise SimulatedWriteError(table.name)
        super().save(table, rows, path)


def compute_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
