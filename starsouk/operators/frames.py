"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, create_map, explode, inline, lit, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst's predicate pushdown inlines a projected expression into every condition that
    references it. Generators are not inlined, so wrapping the expressions in a single-row
    generator avoids repeating work such as parsing.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def aggregate_counters(
    rows: DataFrame, counters: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Compute named aggregates in one pass and return a ``(label_col, value_col)`` row for each."""
    map_args = [
        expr for name, counter in counters.items() for expr in (lit(name), counter)
    ]
    aggregated = rows.agg(create_map(*map_args).alias("counters"))
    return aggregated.select(explode("counters").alias(label_col, value_col))


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def value_counts(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``(column_name, raw_value, n_rows)`` for each value of each column, in one scan."""
    unpivoted = rows.unpivot(
        [], [f"`{name}`" for name in columns], "column_name", "raw_value"
    )
    return unpivoted.groupBy("column_name", "raw_value").agg(count("*").alias("n_rows"))
