"""Stage intermediate results in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starsouk.session import default_settings
from starsouk.storage.paths import find_paths, join_path, resolve_path

# A function that materializes a DataFrame and reads it back.
Stage = Callable[[DataFrame], DataFrame]

# For large tables of short, repetitive values. Small row groups keep the files splittable.
DENSE_BLOCK_BYTES = 16 * 2**20
DENSE_PARQUET = {"compression": "zstd", "parquet.block.size": str(DENSE_BLOCK_BYTES)}

# Upstream shuffle files are not needed once a table is staged, so delete them to free disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_temp_dir_lock = Lock()
_staged_in_scope: ContextVar[list | None] = ContextVar("staged_in_scope", default=None)


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="starsouk-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _temp_dir_lock:
        return Path(_get_temp_dir().name).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join_path(_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def _write(rows: DataFrame, path: str, dense: bool) -> None:
    writer = rows.write.options(**DENSE_PARQUET) if dense else rows.write
    # Dictionary encoding costs more than it saves on a table that is read only a few times.
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        writer.option("parquet.enable.dictionary", False).parquet(path)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    The result is read with ``spark``, which defaults to the DataFrame's own session.
    If ``dense`` is set, the table is written with :data:`DENSE_PARQUET`.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "stage")
    _write(rows, path, dense)
    staged_paths = _staged_in_scope.get()
    if staged_paths is not None:
        staged_paths.append(resolve_path(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def resumable_stage(
    spark: SparkSession, cache_key: str, n_rows: int
) -> Iterator[Stage]:
    """Yield a function that stages one dense table, retained for retries if the block fails.

    A later block with the same ``cache_key`` reuses that table, provided it still has ``n_rows``
    rows. On success, the table is deleted only if this block wrote it.
    """
    prefix = f"resume-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"
    output_path = scratch_path(spark, prefix)

    def stage(rows: DataFrame) -> DataFrame:
        reader = spark.read.schema(rows.schema)
        for marker in find_paths(spark, _scratch_root(spark), f"{prefix}-*/_SUCCESS"):
            existing = reader.parquet(marker.removesuffix("/_SUCCESS"))
            if existing.count() == n_rows:
                return existing
        _write(rows, output_path, dense=True)
        return reader.parquet(output_path)

    yield stage
    file_system, path = resolve_path(spark, output_path)
    file_system.delete(path, True)


@contextmanager
def staging() -> Iterator[None]:
    """Track the tables created by :func:`materialize` in this block and delete them on exit.

    Intended for jobs that write out their results: DataFrames built inside the block must not be
    used after it exits.
    """
    staged_paths: list = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for file_system, path in staged_paths:
            file_system.delete(path, True)
