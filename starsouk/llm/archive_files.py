"""Read and write web archive files on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from starsouk.llm.batches import limit_arrow_batch_size
from starsouk.storage.paths import find_paths, move

TARGET_FILE_BYTES = 8 * 2**20
GZIP_LEVEL = 1

_BATCH_BYTES = 4 * 2**20
_RECORD_OVERHEAD = 512


class ArchiveError(ValueError):
    """Raised when an archive is malformed."""


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, raising :class:`ArchiveError` if the stream is truncated."""
    chunks, remaining = [], length
    # Read in chunks so that a corrupt length cannot allocate more memory than the file holds.
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"{length} bytes are declared but {length - remaining} are left"
        )
    return b"".join(chunks)


def next_line(stream: BinaryIO) -> bytes:
    """Return the next non-empty line without its line ending, or empty bytes at EOF."""
    return next(filter(None, (line.rstrip(b"\r\n") for line in stream)), b"")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the terminating blank line, and payload.

    Non-HTTP content is returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline().rstrip(b"\r\n"):
        pass
    return block[: stream.tell()], block[stream.tell() :]


def _parse_file(path: str, content: bytes, parse: Callable) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    record_no = 0
    try:
        for record in parse(stream):
            yield {"path": path, "record_no": record_no, **record}
            record_no += 1
    except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"path": path, "record_no": record_no, "error": str(error)}


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterable[dict]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Read archives into one row per record with ``path``, ``record_no``, ``fields`` and ``error``.

    Files may be uncompressed or gzipped. Each is read by a single task and parsed record by record.
    A corrupt file yields the records before the failure, followed by one row with ``error`` set.
    """
    schema = pa.schema(
        {"path": pa.string(), "record_no": pa.int64(), **fields, "error": pa.string()}
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                for record in _parse_file(file_path.as_py(), content.as_py(), parse):
                    records.append(record)
                    buffered_bytes += _RECORD_OVERHEAD + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_partition, from_arrow_schema(schema))


def _gzip_member(data: bytes) -> bytes:
    return gzip.compress(data, GZIP_LEVEL, mtime=0)


def write_records(
    df: DataFrame,
    output_dir: str,
    extension: str,
    serialize_record: Callable[[dict], bytes],
    build_header: Callable[[dict], bytes],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write a new directory of archives of about ``target_bytes`` each, one gzip member per record.

    ``serialize_record`` encodes a row, and ``build_header`` builds a file's header from its first
    row. Files go through Spark's text writer, so only successful tasks commit output. The writer
    appends a line separator, so NUL is used as the separator and replaces the trailing zero byte
    that ends any gzip member under 16 MiB.
    """

    def build_file(members: list[bytes]) -> pa.RecordBatch:
        padding = [] if members[-1].endswith(b"\0") else [_gzip_member(b"")]
        return pa.record_batch({"content": [b"".join(members + padding)[:-1]]})

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            members = members or [_gzip_member(build_header(row))]
            members.append(_gzip_member(serialize_record(row)))
            buffered_bytes += len(members[-1])
            if buffered_bytes >= target_bytes:
                yield build_file(members)
                members, buffered_bytes = [], 0
        if members:
            yield build_file(members)

    limit_arrow_batch_size()
    files_df = df.mapInArrow(serialize_partition, "content binary").selectExpr(
        "string(content)"
    )
    files_df.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    for part_path in find_paths(df.sparkSession, output_dir, "part-*.txt"):
        move(
            df.sparkSession,
            part_path,
            f"{part_path.removesuffix('.txt')}.{extension}.gz",
        )
