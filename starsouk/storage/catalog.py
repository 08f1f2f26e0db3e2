"""Expose warehouse tables to SQL users through a catalog namespace.

Each table is registered, with its types and defaults, as the external table ``<name>_writes``,
partitioned by write. ``<name>`` is a view over the active writes. New partitions stay hidden until
the view is atomically updated, so readers always see either the complete old snapshot or the
complete new one, and no data is copied.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsouk.storage.paths import find_paths, join_path, make_folder
from starsouk.storage.table import Table, Write, spark_type


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition_path: str) -> str:
    pairs = (part.split("=") for part in partition_path.split("/"))
    return f"PARTITION ({', '.join(f'{key} = {_sql_literal(value)}' for key, value in pairs)})"


def _table_ddl(table: Table) -> str:
    defaults = {name: f" DEFAULT {value}" for name, value in table.defaults.items()}
    columns = ", ".join(
        f"{name} {spark_type(dtype)}{defaults.get(name, '')}"
        for name, dtype in table.columns.items()
    )
    partition_defs = ["write string"]
    if table.layout:
        partition_column = table.layout.partition_column
        partition_defs.append(
            f"{partition_column} {table.stored_types[partition_column]}"
        )
    return f"({columns}) USING parquet PARTITIONED BY ({', '.join(partition_defs)})"


def _write_range_predicate(writes: Sequence[Write]) -> str:
    if not writes:
        return "false"
    return f"write BETWEEN {_sql_literal(writes[0].name)} AND {_sql_literal(writes[-1].name)}"


class Namespace:
    """A Spark catalog schema whose ``location`` has one subdirectory per registered table."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A namespace takes letters, digits and '_' only, not {name!r}"
            )
        self.spark = spark
        self.name = name
        self.home = location

    def declare(self, table: Table) -> None:
        """Create the schema, the external table and its view if they do not exist."""
        view = f"{self.name}.{table.name}"
        catalog = self.spark.catalog
        if catalog.tableExists(view):
            if catalog.getTable(view).tableType != "VIEW":
                raise ValueError(f"{view} already exists and holds data of its own")
            return
        table_path = join_path(self.home, table.name)
        make_folder(self.spark, table_path)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {_sql_literal(self.home)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {view}_writes {_table_ddl(table)} LOCATION {_sql_literal(table_path)}"
        )
        self.spark.sql(f"CREATE VIEW {view} AS {self._query(table, [])}")

    def show(self, table: Table, writes: Sequence[Write]) -> None:
        """Update the table's partitions and view to expose exactly the given writes."""
        self.declare(table)
        view = f"{self.name}.{table.name}"
        registered = self.partitions(table)
        new_partitions = [
            f"{_partition_clause(path[path.rindex('write=') :])} LOCATION {_sql_literal(path)}"
            for write in writes
            if write.name not in registered
            for path in self._folders(table, write)
        ]
        if new_partitions:
            self.spark.sql(f"ALTER TABLE {view}_writes ADD {' '.join(new_partitions)}")
        self.spark.sql(f"ALTER VIEW {view} AS {self._query(table, writes)}")
        superseded = registered.keys() - {write.name for write in writes}
        # The table is external, so dropping a partition removes its metadata but not its files.
        stale_partitions = [
            _partition_clause(path) for name in superseded for path in registered[name]
        ]
        if stale_partitions:
            self.spark.sql(
                f"ALTER TABLE {view}_writes DROP {', '.join(stale_partitions)}"
            )

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Return the table's registered partitions, grouped by write name."""
        table_name = f"{self.name}.{table.name}_writes"
        by_write = {}
        if self.spark.catalog.tableExists(table_name):
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect():
                by_write.setdefault(
                    path.split("/")[0].removeprefix("write="), []
                ).append(path)
        return by_write

    def _folders(self, table: Table, write: Write) -> list[str]:
        if not table.layout:
            return [write.path]
        return find_paths(self.spark, write.path, f"{table.layout.partition_column}=*")

    def _query(self, table: Table, writes: Sequence[Write]) -> str:
        columns = ", ".join(table.columns)
        source = f"{self.name}.{table.name}_writes"
        upserts = [write for write in writes if write.mode == "upsert"]
        base_predicate = _write_range_predicate(
            [write for write in writes if write.mode != "upsert"]
        )
        if not upserts:
            return f"SELECT {columns} FROM {source} WHERE {base_predicate}"
        rank_expr = (
            f"rank() OVER (PARTITION BY {table.merge_key} ORDER BY write DESC) AS _age"
        )
        return (
            f"WITH upserts AS (SELECT * FROM {source} WHERE {_write_range_predicate(upserts)}) "
            f"SELECT {columns} FROM {source} ANTI JOIN upserts USING ({table.merge_key}) "
            f"WHERE {base_predicate} "
            f"UNION ALL SELECT {columns} FROM (SELECT *, {rank_expr} FROM upserts) WHERE _age = 1"
        )
