"""Read corpus tables and prepare them for the operators."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    struct,
    to_json,
    xxhash64,
)

from starsouk.operators.joins import estimated_bytes
from starsouk.operators.ranking import first_per_key
from starsouk.storage.paths import join_path

log = logging.getLogger(__name__)

# Below this size a table is usually one row group, which only one task can read.
SINGLE_SPLIT_BYTES = 24 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores, only if small, to parallelize expensive per-row work."""
    if estimated_bytes(df) > SINGLE_SPLIT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and drop rows with a null ID.

    Among duplicates, the row whose text sorts first is kept. The number of dropped rows is logged.
    If there are no null or duplicate IDs, only the ID column is shuffled.
    """
    id_counts = docs.groupBy("doc_id").agg(count("*").alias("n"))
    num_dropped = id_counts.agg(
        F.sum(col("n") - isnotnull("doc_id").cast("int"))
    ).first()[0]
    if not num_dropped:
        return docs
    log.warning("Left out %d rows whose doc_id is null or repeated", num_dropped)
    nested_df = docs.filter(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    order_by = [asc_nulls_last("row.text"), xxhash64(to_json("row"))]
    return first_per_key(nested_df, ["doc_id"], order_by).select("row.*")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
