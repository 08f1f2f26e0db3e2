"""Selective reads of the stored fact table.

The table is partitioned by month; its files are sorted by day, region and status and have Bloom
filters on customer, product and courier. Filtering on any of these enables data skipping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct

from starsouk.functions.measures import sum_money, total
from starsouk.operators.frames import value_counts
from starsouk.operators.ranking import first_per_key


def in_month(year: int, month: int) -> Column:
    """Return a predicate for one month. The fact table must be read with its hidden columns."""
    period = year * 100 + month
    # Orders that were outside the calendar at write time are stored in partition 0.
    partition_filter = (col("periode") == period) | (col("periode") == 0)
    date_filter = col("id_temps").between(period * 100 + 1, period * 100 + 31)
    return partition_filter & date_filter


def most_frequent_values(
    fact: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Return each string column's mode (the smallest value on ties), or None for empty input."""
    counts = value_counts(fact, columns)
    modes = first_per_key(counts, ["column_name"], [desc("n_rows"), "raw_value"])
    return dict.fromkeys(columns) | dict(
        modes.select("column_name", "raw_value").collect()
    )


def aggregate_slices(fact: DataFrame, slices: Mapping[str, Column]) -> DataFrame:
    """Aggregate orders, units and revenue for each named slice in a single scan of their union."""
    totals = [
        struct(
            lit(name).alias("slice_name"),
            count_if(condition).alias("nb_commandes"),
            total("quantite", condition).alias("total_articles"),
            sum_money("montant_ligne", condition).alias("chiffre_affaires"),
        )
        for name, condition in slices.items()
    ]
    filtered = fact.filter(reduce(or_, slices.values()))
    return filtered.agg(array(*totals).alias("slices")).select(inline("slices"))
