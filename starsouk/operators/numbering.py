"""Global gap-free row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted within partitions and materialized once. Per-partition subtotals
then provide the offsets that convert local positions to global ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    when,
)

from starsouk.storage.scratch import Stage, materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_MASK = 2**33 - 1

SHORT_LIST_ROWS = 5000


def _stage_blocks(
    partitioned: DataFrame, order: Sequence[Column | str], stage: Stage = materialize
) -> DataFrame:
    # Range boundaries can change between evaluations, so the partitions must be materialized.
    sorted_rows = partitioned.sortWithinPartitions(*order)
    position = monotonically_increasing_id().bitwiseAND(_ROW_MASK) + 1
    return stage(
        sorted_rows.withColumns({"_block": spark_partition_id(), "_place": position})
    )


def _array_literal(values: Iterable[int | Decimal], sql_type: str) -> Column:
    return split(lit(",".join(map(str, values))), ",").try_cast(f"array<{sql_type}>")


def _block_offset(subtotals: Mapping[int, int | Decimal], sql_type: str) -> Column:
    partitions = range(max(subtotals, default=0))
    offsets = accumulate(
        (subtotals.get(partition, 0) for partition in partitions), initial=0
    )
    return get(_array_literal(offsets, sql_type), col("_block"))


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Number rows from ``after + 1``. For deterministic results, ``order`` must have no ties."""
    return number_range_partitions(
        rows.repartitionByRange(*order), order, name, lit(True), after
    )


def number_rows_by_position(rows: DataFrame, position_col: str, name: str) -> DataFrame:
    """Number rows by a unique integer column, skipping the shuffle and staging for small inputs."""
    positions = sorted(
        value for (value,) in rows.select(position_col).take(SHORT_LIST_ROWS + 1)
    )
    if len(positions) > SHORT_LIST_ROWS:
        return number_rows(rows, [position_col], name)
    position_array = _array_literal(positions, "bigint")
    return rows.withColumn(name, array_position(position_array, col(position_col)))


def number_range_partitions(
    partitioned: DataFrame,
    order: Sequence[Column | str],
    name: str,
    condition: Column,
    after: int = 0,
    stage: Stage = materialize,
) -> DataFrame:
    """Number rows matching ``condition`` as in :func:`number_rows`; other rows get null.

    The input must come from ``repartitionByRange`` followed only by row-wise transformations.
    Spark evaluates everything upstream of a range partitioning twice, so put expensive expressions
    in those transformations. ``order`` must sort matching rows first, in range-partition order.
    """
    staged = _stage_blocks(partitioned, order, stage)
    row_counts = dict(staged.filter(condition).groupBy("_block").count().collect())
    row_number = _block_offset(row_counts, "bigint") + col("_place") + after
    return staged.withColumn(name, when(condition, row_number)).drop("_block", "_place")


def with_running_total(
    rows: DataFrame, order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``row_number``, the inclusive ``running_total`` of ``value_col`` and its ``grand_total``.

    ``value_col`` must be an integer or decimal column without nulls; ``order`` must have no ties.
    """
    staged = _stage_blocks(rows.repartitionByRange(*order), order)
    summary = staged.groupBy("_block").agg(
        F.count("*"), F.sum(value_col).alias("subtotal")
    )
    total_type = dict(summary.dtypes)["subtotal"]
    partition_stats = summary.collect()
    row_counts = {partition: count for partition, count, _ in partition_stats}
    subtotals = {partition: subtotal for partition, _, subtotal in partition_stats}

    running_window = (
        Window.partitionBy("_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = _block_offset(subtotals, total_type) + F.sum(value_col).over(
        running_window
    )
    return staged.withColumns(
        {
            "row_number": _block_offset(row_counts, "bigint") + col("_place"),
            "running_total": running_total.cast(total_type),
            "grand_total": lit(sum(subtotals.values())).cast(total_type),
        }
    ).drop("_block", "_place")
