"""Read CSV records across input splits, with support for multiline quoted fields.

A task cannot tell whether its split starts inside a quoted field. However, each line can be
classified independently as preserving, toggling or overwriting the quote state. Composing these
transitions per split gives each split's initial state, which is then used to assign lines to
records. Files in which no line ends inside quotes skip this step, since each line is one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starsouk.operators.joins import broadcast_if_small
from starsouk.sources.feeds import SourceError
from starsouk.storage.scratch import materialize

_CLOSED_FIELD = r'(?:(?:"[^"]*+")++)?+(?!")[^,]*+'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``value`` (carriage returns preserved) and ``_split`` (file and offset)."""
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")
    return spark.read.text(path, lineSep="\n").select("value", split)


def strip_line_ending(col_name: str) -> Column:
    """Remove one trailing carriage return, if present."""
    return expr(
        f"IF(endswith({col_name}, '\\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def ends_in_quotes(line: Column) -> Column:
    """Whether a line that begins a record stops inside a quoted field."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def _running_quote_state(window: WindowSpec, initial_state: Column) -> Column:
    """Return the quote state (1 inside quotes) after each row, starting from ``initial_state``."""
    toggles = count_if(col("from_outside") > col("from_inside")).over(window)
    reset_state = when(
        col("from_outside") == col("from_inside"), col("from_outside") + toggles
    )
    return (
        coalesce(last(reset_state, ignorenulls=True).over(window), initial_state)
        + toggles
    ) % 2


def _cumulative_window(partition_by: str, order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into ``(_split, _row, value)`` records, keeping each first line's position."""
    line = col("value")
    transitions = materialize(
        lines.withColumns(
            {
                "_row": monotonically_increasing_id(),
                "from_outside": ends_in_quotes(line).cast("int"),
                "from_inside": ends_in_quotes(concat(lit('"'), line)).cast("int"),
            }
        )
    )
    split_window = _cumulative_window("_split", "_row")
    file_window = _cumulative_window("_split.file_path", "_split")
    # From here on, the two columns hold the split's cumulative state for each initial state.
    running_states = transitions.withColumns(
        {
            "from_outside": _running_quote_state(split_window, lit(0)),
            "from_inside": _running_quote_state(split_window, lit(1)),
        }
    )
    split_summaries = running_states.groupBy("_split").agg(
        max_by("from_outside", "_row").alias("from_outside"),
        max_by("from_inside", "_row").alias("from_inside"),
        expr(
            "array(count_if(from_outside = 0), count_if(from_inside = 0)) AS record_ends"
        ),
    )
    splits = materialize(
        split_summaries.withColumn("end", _running_quote_state(file_window, lit(0)))
        .withColumn(
            "start", lag("end", default=0).over(file_window.rowsBetween(-1, -1))
        )
        .withColumn("ended", expr("record_ends[int(start)]"))
        .withColumn("n", F.sum("ended").over(file_window) - col("ended"))
        .select("_split", "start", "end", "n")
    )
    file_states = splits.groupBy("_split.file_path").agg(
        max_by("end", "_split").alias("end")
    )
    malformed_file = file_states.filter("end = 1").first()
    if malformed_file:
        raise SourceError(f"{malformed_file.file_path} ends inside a quoted field")

    ends_record = expr("1 - IF(start = 0, from_outside, from_inside)")
    sorted_lines = sort_array(collect_list(struct("_split", "_row", "value")))
    return (
        running_states.join(broadcast_if_small(splits), "_split")
        .withColumn("n", col("n") + F.sum(ends_record).over(split_window) - ends_record)
        .groupBy("_split.file_path", "n")
        .agg(sorted_lines.alias("parts"))
        .selectExpr(
            "parts[0]._split", "parts[0]._row", r"array_join(parts.value, '\n')"
        )
        .toDF("_split", "_row", "value")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty records as ``value``, with consecutive ``_row`` numbers per ``_split``.

    Supports LF and CRLF line endings. Raises ``SourceError`` if a file ends inside quotes.
    """

    def clean_records(records: DataFrame) -> DataFrame:
        return records.withColumn("value", strip_line_ending("value")).filter(
            "value != ''"
        )

    lines = read_lines(spark, path)
    multiline_files = (
        lines.filter(ends_in_quotes(col("value"))).select("_split.file_path").distinct()
    )
    # Safe to collect: bounded by the file listing, which the driver already holds.
    multiline_paths = [file_path for (file_path,) in multiline_files.collect()]
    is_multiline = col("_split.file_path").isin(multiline_paths)
    single_line_records = clean_records(lines.filter(~is_multiline))
    single_line_records = single_line_records.withColumn(
        "_row", monotonically_increasing_id()
    )
    if not multiline_paths:
        return single_line_records
    row_number = F.row_number().over(Window.partitionBy("_split").orderBy("_row"))
    merged_records = clean_records(_merge_multiline_records(lines.filter(is_multiline)))
    return single_line_records.unionByName(
        merged_records.withColumn("_row", row_number)
    )
