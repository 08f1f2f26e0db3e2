"""Data profiling for raw feeds (before cleaning) and stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from starsouk.functions.measures import or_zero, total
from starsouk.operators.frames import text_columns, union_all, value_counts
from starsouk.storage.table import Table, max_length

SUMMARIES_PER_CORE = 4


def count_blank_fields(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count values that are exactly ``''`` in each string column, omitting columns with none."""

    def profile_source(source_name: str, df: DataFrame) -> DataFrame:
        columns = text_columns(df)
        blank_counts = map_from_arrays(
            lit(columns), array(*[count_if(df[name] == "") for name in columns])
        )
        return df.agg(blank_counts.alias("blanks"), count("*").alias("n_rows")).select(
            lit(source_name).alias("source_name"),
            explode("blanks").alias("column_name", "n_blank"),
            "n_rows",
        )

    return union_all(profile_source(*source) for source in sources.items()).filter(
        "n_blank > 0"
    )


def profile_columns(df: DataFrame, source_name: str) -> DataFrame:
    """Count rows, nulls, empty strings, exact distinct values and characters per string column."""
    columns = text_columns(df)
    value = col("raw_value")
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name")
    )
    return (
        union_all([value_counts(df, columns), placeholder_df])
        .groupBy(lit(source_name).alias("source_name"), "column_name")
        .agg(
            total("n_rows").alias("n_rows"),
            total("n_rows", value.isNull()).alias("n_null"),
            total("n_rows", value == "").alias("n_empty"),
            count(value).alias("n_distinct"),
            or_zero(F.sum(col("n_rows") * length(value))).alias("n_chars"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return values that make up at least ``min_share`` of a string column, with their counts.

    Nulls count as ``''``. A fixed-size Misra-Gries summary finds every candidate, and a second
    scan counts only those. This avoids the large shuffle of grouping by every value.
    """
    values_df = df.select(*columns).fillna("")
    num_partitions = (
        SUMMARIES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    candidates = (
        values_df.coalesce(num_partitions)
        .freqItems(list(columns), min_share / 2)
        .first()
    )
    masked_df = values_df.select(
        *[
            when(col(name).isin(values), col(name)).alias(name)
            for name, values in zip(columns, candidates)
        ]
    )
    is_frequent = try_divide("n_rows", lit(df.count())) >= min_share
    return value_counts(masked_df, columns).filter(isnotnull("raw_value") & is_frequent)


def build_data_dictionary(table: Table, df: DataFrame) -> DataFrame:
    """List each column's type, primary key flag, length limit, null count and longest length."""
    stored_types = dict(df.dtypes)

    def build_entry(name: str, declared_type: str) -> Column:
        is_string = stored_types[name] == "string"
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(stored_types[name]).alias("data_type"),
            lit(name == table.primary_key).alias("primary_key"),
            lit(max_length(declared_type)).cast("int").alias("max_length"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            (F.max(length(name)) if is_string else lit(None).cast("int")).alias(
                "longest"
            ),
        )

    entries = array(*(build_entry(*column) for column in table.columns.items()))
    return df.agg(entries.alias("entries")).select(inline("entries"))
