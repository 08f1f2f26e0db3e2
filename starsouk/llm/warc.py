"""Convert legacy ARC archives to WARC 1.1, and read WARC files.

ARC has no record ids, types or digests, so the converter derives them. An id is a name-based UUID
of the capture's ARC file path and record number, so ids are stable across runs. A capture whose
payload is already in the archive becomes a ``revisit`` that keeps only its HTTP headers.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    struct,
    timestamp_seconds,
    translate,
    when,
)

from starsouk.llm.archive_files import (
    TARGET_FILE_BYTES,
    ArchiveError,
    next_line,
    read_exactly,
    read_records,
    split_http,
    write_records,
)
from starsouk.operators.skew import broadcast_or_salted_join
from starsouk.storage.scratch import materialize

MIN_REVISIT_BYTES = 100

# The WARC 1.1 profile URI for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

# Maps column names to WARC header fields.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_FIELDS = {
    **dict.fromkeys(_HEADERS, pa.string()),
    "http_head": pa.binary(),
    "payload": pa.binary(),
}


def name_based_record_id(name: Column) -> Column:
    """Build a record id from the version 5 UUID of ``name`` in the URL namespace."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        digest.substr(*span) for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def _with_warc_fields(captures: DataFrame, order_by: Column) -> DataFrame:
    """Derive the WARC fields that can be computed from each capture alone."""
    head, payload = (coalesce(name, lit(b"")) for name in ("http_head", "payload"))
    location = concat_ws("#", "path", "record_no")
    read_error = raise_error(
        concat_ws(": ", lit("Unreadable ARC record"), location, "error")
    )
    is_http = length(head) > 0
    return captures.select(
        order_by.alias("order"),
        when(isnull("error"), name_based_record_id(location))
        .otherwise(read_error)
        .alias("record_id"),
        when(is_http, "response").otherwise("resource").alias("record_type"),
        coalesce("fetched_at", timestamp_seconds(lit(0))).alias("date"),
        coalesce("url", lit("about:blank")).alias("url"),
        "ip_address",
        when(is_http, _HTTP_RESPONSE)
        .otherwise(col("content_type"))
        .alias("content_type"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("payload_digest"),
        head.alias("http_head"),
        payload.alias("payload"),
    )


def convert_captures(
    captures: DataFrame,
    order_by: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each row of :func:`~starsouk.llm.arc.read_arc` to a record for :func:`write_warc`.

    HTTP captures become ``response`` records and all others ``resource`` records. Responses with
    identical payloads of at least ``min_revisit_bytes`` are deduplicated: all but the first by
    ``order_by`` become revisits of it. The default order is capture time, with ties broken by
    record id. The aggregation uses only digests, so a payload may have any number of duplicates.

    A null payload defaults to empty, a null URL to ``about:blank`` and a null time to the Unix
    epoch. Rows with the same ``path`` and ``record_no`` get the same id. Extra columns are ignored,
    and empty input gives empty output. A row with an ``error`` fails the job; filter those out to
    convert the rest.
    """
    records = _with_warc_fields(
        captures, col("fetched_at") if order_by is None else order_by
    )
    is_candidate = (col("record_type") == "response") & (
        length("payload") >= min_revisit_bytes
    )
    first_capture = F.min(struct("order", "record_id", "url", "date")).alias("first")
    duplicate_digests = materialize(
        records.filter(is_candidate)
        .groupBy("payload_digest")
        .agg(first_capture, count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = is_candidate & (col("first.record_id") != col("record_id"))
    return (
        broadcast_or_salted_join(
            records, duplicate_digests, "payload_digest", row_id="record_id"
        )
        .withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise(
                    col("record_type")
                ),
                "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
                "profile": when(is_revisit, _REVISIT_PROFILE),
                "refers_to": when(is_revisit, col("first.record_id")),
                "refers_to_url": when(is_revisit, col("first.url")),
                "refers_to_date": when(is_revisit, col("first.date")),
            }
        )
        .select(*_FIELDS)
    )


def _format_header_value(name: str, value: str | datetime) -> str:
    if isinstance(value, datetime):
        return "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}Z".format(*value.utctimetuple())
    if name.endswith("url"):
        return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), value)
    return " ".join(value.split())


def _block_digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"


def _serialize_record(record: Mapping) -> bytes:
    block = (record.get("http_head") or b"") + (record["payload"] or b"")
    lines = [
        "WARC/1.1",
        *(
            f"{field}: {_format_header_value(name, value)}"
            for name, field in _HEADERS.items()
            if (value := record.get(name))
        ),
        f"WARC-Block-Digest: {_block_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def _build_warcinfo(first_record: Mapping) -> bytes:
    return _serialize_record(
        {
            "record_type": "warcinfo",
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, first_record['record_id']).urn}>",
            "date": first_record["date"],
            "content_type": "application/warc-fields",
            "payload": b"software: starsouk\r\nformat: WARC File Format 1.1\r\n",
        }
    )


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write records to a new directory of ``.warc.gz`` files, each starting with a ``warcinfo``."""
    write_records(
        records.select(*_FIELDS),
        output_dir,
        "warc",
        _serialize_record,
        _build_warcinfo,
        file_bytes,
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and headers:
            headers[name] = " ".join([headers[name], line.strip(" \t")]).strip(" ")
        else:
            field, _, value = line.partition(":")
            headers[name := field.lower()] = value.strip(" \t")
    return headers


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one WARC file, verifying any hex-encoded SHA-256 block digests."""
    while line := next_line(stream):
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"not the start of a WARC record: {line[:100]!r}")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ArchiveError("the record declares no length")
        block = read_exactly(stream, int(headers["content-length"]))
        expected = headers.get("warc-block-digest", "").lower()
        actual = _block_digest(block)
        if (
            expected.startswith("sha256:")
            and len(expected) == len(actual)
            and expected != actual
        ):
            raise ArchiveError("the block does not match its digest")
        is_http = headers.get("content-type", "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        fields = {name: headers.get(field.lower()) for name, field in _HEADERS.items()}
        yield {**fields, "http_head": head, "payload": payload}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files as one row per record; a corrupt file ends with an ``error`` row."""
    return read_records(spark, path, parse_warc, _FIELDS)
