"""Exact per-key medians that scale to skewed keys and high-cardinality values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def lower_medians(
    rows: DataFrame, key: str, value_col: str, bucket_width: int
) -> DataFrame:
    """Return ``(key, median, n_rows)``, using the lower middle value for even row counts.

    A histogram identifies the bucket containing the median, and only that bucket is searched.
    Each window partition is limited to one key's buckets or one bucket's distinct values.
    """
    counts = rows.groupBy(key, value_col).count()
    counts = counts.withColumn("bucket", expr(f"{value_col} div {bucket_width}"))

    key_window = Window.partitionBy(key)
    median_buckets = (
        counts.groupBy(key, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn("n_rows", F.sum("size").over(key_window))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("bucket")) - col("size")
        )
        .withColumn("place", expr("(n_rows + 1) div 2 - below"))
        .filter("place BETWEEN 1 AND size")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "bucket").orderBy(value_col)
    )
    return (
        counts.join(median_buckets, [key, "bucket"])
        .withColumn("reached", cumulative_count)
        .filter("place BETWEEN reached - count + 1 AND reached")
        .select(key, col(value_col).alias("median"), "n_rows")
    )
