"""Reader for the legacy ARC web archive format, versions 1 and 2.

A file begins with a ``filedesc://`` record that declares its version. Each record has one header
line of space-separated fields, followed by a body whose byte length is given by the last field.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsouk.llm.archive_files import (
    ArchiveError,
    next_line,
    read_exactly,
    read_records,
    split_http,
)

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_COMMON_HEADER_PATTERN = r"(?P<url>.+?) (?P<ip_address>[\da-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*)"
_HEADER_LINES = {
    1: re.compile(rf"{_COMMON_HEADER_PATTERN} (?P<length>\d+)", re.ASCII),
    2: re.compile(
        rf"{_COMMON_HEADER_PATTERN} (?P<status>\d{{1,3}}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
        r" (?P<length>\d+)",
        re.ASCII,
    ),
}
_FILE_HEADER = re.compile(rb"filedesc://.* (\d+)")
_TEXT_FIELDS = ("url", "ip_address", "content_type", "checksum", "location")

_FIELDS = {
    "arc_version": pa.int32(),
    **dict.fromkeys(_TEXT_FIELDS, pa.string()),
    "fetched_at": pa.timestamp("us", "UTC"),
    "status": pa.int32(),
    "http_head": pa.binary(),
    "payload": pa.binary(),
}


def _read_version(stream: BinaryIO, first_line: bytes) -> int:
    header = _FILE_HEADER.fullmatch(first_line)
    if not header:
        raise ArchiveError("the file does not begin with a filedesc record")
    version = read_exactly(stream, int(header[1])).partition(b" ")[0]
    if version not in (b"1", b"2"):
        raise ArchiveError(f"unknown ARC version {version[:20]!r}")
    return int(version)


def _parse_timestamp(digits: str) -> datetime | None:
    """Parse ``YYYYMMDDhhmmss`` as UTC, zero-padding a missing time. Return None if invalid."""
    padded = digits.ljust(14, "0")
    parts = (int(padded[i : i + 2]) for i in range(4, 14, 2))
    try:
        return datetime(int(padded[:4]), *parts, tzinfo=timezone.utc)
    except ValueError:
        return None


def _decode_header(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield one record per capture in an ARC file."""
    first_line = next_line(stream)
    version = _read_version(stream, first_line) if first_line else None
    while line := next_line(stream):
        match = _HEADER_LINES[version].fullmatch(_decode_header(line))
        if not match:
            raise ArchiveError(f"not a version {version} header line: {line[:100]!r}")
        fields = {
            name: value for name, value in match.groupdict().items() if value != "-"
        }
        http_head, payload = split_http(read_exactly(stream, int(fields["length"])))
        yield {
            "arc_version": version,
            **{name: fields.get(name) for name in _TEXT_FIELDS},
            "fetched_at": _parse_timestamp(fields["date"]),
            "status": int(fields["status"]) if "status" in fields else None,
            "http_head": http_head,
            "payload": payload,
        }


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC files into one row per capture, including its ``http_head`` and ``payload``.

    Fields written as ``-`` or absent in version 1 are null. Payloads are read by declared length,
    so they can have any size and content. A corrupt file's last row has ``error`` set.
    """
    return read_records(spark, path, parse_arc, _FIELDS)
