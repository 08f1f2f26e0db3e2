"""Table definitions: schema, constraints and file layout."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame


def max_length(sql_type: str) -> int | None:
    """Return the maximum length of a ``varchar`` type in code points, or None for other types."""
    match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    return int(match[1]) if match else None


def spark_type(sql_type: str) -> str:
    """Return the Spark type used in Parquet. Only databases enforce ``varchar`` lengths."""
    return "string" if max_length(sql_type) else sql_type


class Write(NamedTuple):
    """One write to a table. ``mode`` is ``replace``, ``append``, ``upsert`` or ``rewrite``."""

    number: int
    mode: str
    label: str
    path: str

    @property
    def name(self) -> str:
        """The value of the ``write`` partition column. Names sort by write number."""
        return self.path.rpartition("=")[2]


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, sort order and Bloom filters, used for data skipping.

    ``partition_value`` is the SQL expression that derives the partition column if it is missing.
    """

    partition_column: str
    partition_value: str
    sort_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints.

    ``hidden`` columns hold lineage metadata; they are stored but only read on request.
    ``merge_key`` is the column that upserts match on.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    hidden: Mapping[str, str] = field(default_factory=dict)
    merge_key: str | None = None
    layout: Layout | None = None

    @property
    def stored_types(self) -> dict[str, str]:
        """The Spark type of every stored column, including hidden columns."""
        return {
            name: spark_type(dtype)
            for name, dtype in {**self.columns, **self.hidden}.items()
        }

    def is_required(self, column: str) -> bool:
        """Return whether a column is non-nullable."""
        return column == self.primary_key or column in self.not_null

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame to the table schema by column name, like a SQL ``INSERT``.

        Extra columns are dropped. Missing columns are filled with their default, or with null if
        they have none. A missing required column without a default raises ``ValueError``.
        """
        exprs = {**self.defaults, **{name: f"`{name}`" for name in df.columns}}
        if self.layout:
            exprs.setdefault(self.layout.partition_column, self.layout.partition_value)
        missing = [
            name
            for name in self.columns
            if self.is_required(name) and name not in exprs
        ]
        if missing:
            raise ValueError(
                f"Rows for {self.name} lack the required columns {missing}"
            )
        return df.selectExpr(
            *[
                f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in self.stored_types.items()
            ]
        )
