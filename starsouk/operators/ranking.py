"""Top-N selection and deduplication by key.

Spark applies a small ``row_number`` limit within each input partition before the shuffle, so
each task shuffles only its local top rows, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsouk.operators.joins import split_by_keys
from starsouk.storage.scratch import materialize


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate, keeping the row that sorts first; ``dropDuplicates`` keeps an arbitrary row."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def first_of_few_copies(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, for wide, cheap-to-scan data with few duplicates.

    Duplicate keys are identified first to avoid shuffling rows with unique keys.
    """
    duplicate_keys = materialize(
        rows.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    possible_duplicates, unique_rows = split_by_keys(rows, duplicate_keys, *keys)
    return unique_rows.unionByName(first_per_key(possible_duplicates, keys, order))
