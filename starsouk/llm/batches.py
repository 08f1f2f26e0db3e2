"""Helpers for passing Spark data to NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

BATCH_BYTES = 2**18
ARROW_MAX_BATCH_BYTES = 2**21

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at :data:`ARROW_MAX_BATCH_BYTES`, unless the session already sets a limit.

    By default a batch holds thousands of whole documents and is copied several times off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        conf.set(_ARROW_MAX_BYTES_CONF, ARROW_MAX_BATCH_BYTES)


def map_batches(
    column: Column,
    return_type: str,
    make_batch_fn: Callable[[], BatchFunction],
    split_batch: Callable[[pa.Array], Iterable[pa.Array]] = lambda batch: [batch],
) -> Column:
    """Apply a batch function to a column as an Arrow UDF, once per slice from ``split_batch``.

    Each task calls ``make_batch_fn`` once to build the function, so a model loads once per task.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield from map(batch_fn, split_batch(batch))
        # The Python worker is reused by later tasks, so return unused memory to the OS.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batch_size()
    return arrow_udf(apply, return_type)(column)


def map_texts(
    text: Column | str,
    return_type: str,
    make_batch_fn: Callable[[], BatchFunction],
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Run :func:`map_batches` on a column's :func:`text_slices`, treating null as empty text."""
    non_null_text = coalesce(text, lit(""))
    return map_batches(
        non_null_text,
        return_type,
        make_batch_fn,
        lambda texts: text_slices(texts, batch_bytes),
    )


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``batch_bytes`` to bound intermediate array sizes."""
    for start, end in slice_by_weight(np.diff(utf8_bytes(texts)[1]), batch_bytes):
        yield texts[start:end]


def slice_by_weight(weights: np.ndarray, target: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges, each weighing less than ``target`` excluding its last item."""
    bucket_ids = (np.cumsum(weights) - weights) // target
    return run_ranges(bucket_ids)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the half-open index range of each run of equal values."""
    starts = run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` into tables of about ``target_rows`` rows.

    A key is never split across tables, so the caller must bound the number of rows per key.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows + len(batch) >= target_rows and len(batch):
            last_group_start = int(run_starts(batch[key].to_numpy())[-1])
            if last_group_start:
                yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
                buffer = []
                buffered_rows = 0
                batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the text offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
