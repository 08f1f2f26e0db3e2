"""Helpers for streaming a feed from an inbox (landing directory) of Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from starsouk.operators.frames import union_all
from starsouk.session import default_settings, run_concurrently
from starsouk.sources.feeds import Feed
from starsouk.storage.paths import join_path, move
from starsouk.storage.scratch import materialize, scratch_path, staging
from starsouk.storage.warehouse import Warehouse

REPLAY_BATCHES = 3

# Keep state on disk in RocksDB, checkpoint only each batch's changes, and disable row count
# tracking to avoid extra reads. Values set explicitly on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed_stream(
    spark: SparkSession, feed: Feed, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Read a feed's files under ``inbox`` as a streaming DataFrame.

    ``max_files`` limits the number of files per micro-batch; a backlog is processed oldest first.
    """
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    reader = spark.readStream.schema(feed.ddl).options(
        recursiveFileLookup=True, **rate_limit
    )
    return reader.parquet(inbox)


def for_each_batch(
    warehouse: Warehouse,
    stream_df: DataFrame,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its ID.

    The checkpoint is stored in the warehouse under ``job_name``. After a crash, Spark retries the
    last batch with the same ID, which jobs use to label their writes. Without a trigger
    ``interval``, such as ``"5 minutes"``, the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", join_path(warehouse.root, "_streams", job_name))
        .trigger(**trigger)
    )
    with default_settings(warehouse.spark, STATE_STORE_SETTINGS):
        return writer.start()


def for_each_order_batch(
    warehouse: Warehouse,
    orders_df: DataFrame,
    job_name: str,
    process_batch: Callable[[DataFrame, DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but also pass each batch's previously seen order IDs.

    Duplicates can arrive arbitrarily late, so no watermark is used. The state is a running count
    per ID: an ID was seen before if that count exceeds its count in the current batch. Unlike
    ``dropDuplicates``, counting pre-aggregates skewed IDs before the shuffle and lets the job
    choose which record to keep.
    """
    keyed_df = orders_df.fillna("", ["id_commande"])
    counts = keyed_df.groupBy("id_commande").agg(count("*").alias("copies"))

    @staging()
    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize(batch_df, warehouse.spark, dense=True)
        seen_before = (F.max("copies") > count("line_no")).alias("is_old")
        seen_ids = (
            staged_df.groupBy("id_commande")
            .agg(seen_before)
            .filter("is_old")
            .drop("is_old")
        )
        process_batch(
            staged_df.filter("copies IS NULL").drop("copies"), seen_ids, batch_id
        )

    return for_each_batch(
        warehouse, union_all([keyed_df, counts]), job_name, split_batch, interval
    )


def _split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    fractions = [i / num_batches for i in range(num_batches + 1)]
    quantiles = df.agg(
        percentile_approx(order_col, fractions).cast("array<string>")
    ).first()[0]
    bounds = [
        lit(q).cast(df.schema[order_col].dataType) for q in (quantiles or [])[1:-1]
    ]
    # Rows with a null ordering value go in the last batch.
    above_bounds = (coalesce(col(order_col) > bound, lit(True)) for bound in bounds)
    predicates = [lit(True), *above_bounds, lit(False)]
    return [
        df.filter(above_low & ~above_high)
        for above_low, above_high in pairwise(predicates)
    ]


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill by replaying a stored feed, unchanged, through a streaming job.

    The feed is split into consecutive, roughly equal ranges of ``order_col``. Each is moved in turn
    into a temporary inbox, and ``start_query`` runs the job from its checkpoint until it catches up.
    """
    spark = df.sparkSession
    pending = scratch_path(spark, "waiting")
    inbox = scratch_path(spark, "inbox")
    parts = {
        str(n): part
        for n, part in enumerate(_split_into_batches(df, order_col, num_batches))
    }
    run_concurrently(
        spark,
        [
            partial(part.write.parquet, join_path(pending, n))
            for n, part in parts.items()
        ],
    )
    for n in parts:
        move(spark, join_path(pending, n), join_path(inbox, n))
        start_query(inbox).awaitTermination()
