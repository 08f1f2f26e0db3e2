"""Tests for ARC parsing and ARC-to-WARC conversion, using synthetic valid and corrupt archives."""

from __future__ import annotations

import gzip
import hashlib
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starsouk.llm.arc import read_arc
from starsouk.llm.warc import convert_captures, read_warc, write_warc

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode("latin-1") + content + b"\n"


def arc(version: int, *records: bytes) -> list[bytes]:
    v2_fields = " 200 - - 0 a.arc" * (version == 2)
    header = f"filedesc://a.arc 0.0.0.0 19990101000000 text/plain{v2_fields}"
    return [record(header, b"%d 0 test\nURL IP-address\n" % version), *records]


def page(page_id: int, payload: bytes) -> bytes:
    return record(
        f"http://example.org/{page_id} 192.0.2.1 {2300 - page_id}0101000000 text/html",
        HTTP_HEAD + payload,
    )


def convert_and_read_warc(spark, base_dir, **options) -> list:
    write_warc(
        convert_captures(read_arc(spark, f"{base_dir}/*.arc*")),
        f"{base_dir}/warc",
        **options,
    )
    return (
        read_warc(spark, f"{base_dir}/warc")
        .filter("record_type <=> 'warcinfo' = false")
        .collect()
    )


def test_converts_arc_v1_and_v2_to_warc(spark, tmp_path):
    adversarial_payload = b"\n\r\n\r\nWARC/1.1\r\nhttp://example.org/ 0 19990101000000 x 5\n\x00\xff\x1f\x8b"
    large_payload = bytes(17 * 2**20)
    v1_records = arc(
        1,
        record(
            "http://example.org/a b/é 192.0.2.1 19961104142103 text/html; charset=x",
            HTTP_HEAD + adversarial_payload,
        ),
        record(
            "dns:example.org - 199611041421 text/dns", b"example.org. 60 IN A 192.0.2.1"
        ),
        record("- 0 19961399000000 no-type", b""),
    )
    v2_header = "https://example.org/c 2001:db8::1 20040229235959 text/html 302 ab12 /d 209 a.arc"
    v2_records = arc(2, record(v2_header, b"HTTP/1.1 302 Found\n\n" + large_payload))
    (tmp_path / "one.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    captures = (
        read_arc(spark, str(tmp_path))
        .drop("payload")
        .orderBy("path", "record_no")
        .collect()
    )
    assert [
        (c.arc_version, c.status, c.checksum, c.location) for c in captures[2:]
    ] == [
        (1, None, None, None),
        (2, 302, "ab12", "/d"),
    ]
    record_ids = [
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{c.path}#{c.record_no}').urn}>"
        for c in captures
    ]
    rows = sorted(
        convert_and_read_warc(spark, tmp_path),
        key=lambda row: record_ids.index(row.record_id),
    )
    assert [(r.record_type, r.url, r.ip_address, r.date) for r in rows] == [
        ("response", "http://example.org/a%20b/é", "192.0.2.1", "1996-11-04T14:21:03Z"),
        ("resource", "dns:example.org", None, "1996-11-04T14:21:00Z"),
        ("resource", "about:blank", "0", "1970-01-01T00:00:00Z"),
        ("response", "https://example.org/c", "2001:db8::1", "2004-02-29T23:59:59Z"),
    ]
    for row, payload in zip(
        rows,
        [adversarial_payload, b"example.org. 60 IN A 192.0.2.1", b"", large_payload],
    ):
        assert row.payload == payload
        assert row.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"


@pytest.mark.parametrize("salted", [False, True])
def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, request, salted
):
    if salted:
        request.getfixturevalue("as_at_scale")
    payloads = [b"h" * 100] * 200 + [b"s" * 99] * 3
    payloads += [random.Random(n).randbytes(300) for n in range(40)]
    for part in range(3):
        pages = [
            page(n, payload) for n, payload in enumerate(payloads) if n % 3 == part
        ]
        (tmp_path / f"{part}.arc").write_bytes(b"".join(arc(1, *pages)))
    rows = convert_and_read_warc(spark, tmp_path, file_bytes=5000)
    assert Counter(row.record_type for row in rows) == {"revisit": 199, "response": 44}
    (original,) = (row for row in rows if row.payload == payloads[0])
    assert original.url == "http://example.org/199"
    assert {
        (
            r.refers_to,
            r.refers_to_url,
            r.refers_to_date,
            r.payload_digest,
            r.http_head,
            r.payload,
        )
        for r in rows
        if r.record_type == "revisit"
    } == {
        (
            original.record_id,
            original.url,
            original.date,
            original.payload_digest,
            HTTP_HEAD,
            b"",
        )
    }

    files = list((tmp_path / "warc").glob("part-*.warc.gz"))
    assert len(files) > 10 and max(file.stat().st_size for file in files) < 6000
    for content in filter(None, (gzip.decompress(file.read_bytes()) for file in files)):
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert content.endswith(b"\r\n\r\n")


def test_corrupt_archives_report_errors_and_fail_conversion(spark, tmp_path):
    valid_archive = b"".join(arc(1, page(1, b"fine"), page(2, b"also fine")))
    corrupt_archives = {
        "short": valid_archive[:-5],
        "line": valid_archive + b"not a header\n",
        "version": b"".join(arc(3)),
        "other": b"<html>",
        "gzip": gzip.compress(valid_archive)[:-20],
    }
    for name, content in corrupt_archives.items():
        (tmp_path / name).write_bytes(content)
    captures = read_arc(spark, str(tmp_path))
    errors = captures.filter("error IS NOT NULL").collect()
    assert sorted(row.path.rpartition("/")[2] for row in errors) == sorted(
        corrupt_archives
    )
    with pytest.raises(Exception, match="Unreadable ARC record"):
        convert_captures(captures).collect()
    assert len(convert_captures(captures.filter("error IS NULL")).collect()) >= 3


def test_reports_block_digest_mismatch(spark, tmp_path):
    digest = hashlib.sha256(b"right").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{digest}\r\n"
    )
    records = (
        f"{header}Content-Length: 5\r\n\r\n{block}\r\n\r\n"
        for block in ("right", "wrong")
    )
    (tmp_path / "a.warc").write_text("".join(records), newline="")
    rows = (
        read_warc(spark, str(tmp_path))
        .select("record_no", "record_type", "error")
        .collect()
    )
    assert sorted(rows) == [
        (0, "resource", None),
        (1, None, "the block does not match its digest"),
    ]


def test_handles_empty_input_nulls_duplicates_and_column_collisions(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"".join(arc(2)))
    assert convert_and_read_warc(spark, tmp_path) == []
    schema = read_arc(spark, str(tmp_path / "empty.arc")).schema
    null_captures = spark.createDataFrame([[None] * len(schema)] * 2, schema)
    null_captures = null_captures.withColumns({"first": lit(1), "record_id": lit(1)})
    write_warc(convert_captures(null_captures), str(tmp_path / "blank"))
    rows = (
        read_warc(spark, str(tmp_path / "blank"))
        .filter("record_type = 'resource'")
        .collect()
    )
    assert [(row.url, row.payload) for row in rows] == [("about:blank", b"")] * 2
