"""Test file parsing against Python's csv and json modules. The malformed files are synthetic."""

import csv
import io
import json
import logging
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starsouk.plans.intake import ingest_files
from starsouk.plans.queries import load_order_files
from starsouk.schema import ORDER_FIELDS, REFUSED_FILES
from starsouk.sources import deliveries, feeds
from starsouk.sources.locations import Sources
from starsouk.sources.queries import scan_orders_csv, validate_source_files
from tests.odd_rows import catalog, rows_with_values, make_order_csv
from tests.support import make_feed_df, collect_sorted_rows


def read_csv(content, fields=ORDER_FIELDS):
    """Parse CSV content and return its validation status and records."""
    if not (content or "").strip():
        return "empty", None
    # Append a sentinel line; it parses as its own record unless a quote is left unclosed.
    text = content.removeprefix("\ufeff") + "\nEND"
    *rows, last_row = filter(None, csv.reader(io.StringIO(text, newline="")))
    header, *records = rows or [[]]
    if last_row != ["END"] or any(len(record) > len(header) for record in records):
        return "malformed", None
    if not set(fields) <= set(header):
        return "missing_field", None
    padded = [record + [""] * len(header) for record in records]
    return "ok", [
        tuple(record[header.index(name)] for name in fields) for record in padded
    ]


def read_json(content):
    """Parse a JSON catalog and return its validation status and product list."""
    if not (content or "").strip():
        return "empty", None
    try:
        document = json.loads(content)
    except ValueError:
        return "malformed", None
    if isinstance(document, dict) and isinstance(document.get("produits"), list):
        return "ok", document["produits"]
    return "missing_field", None


def read_feed_files(feeds_dir, feed):
    """Return a feed's distinct ``(received_at, file_id, content)`` tuples in arrival order."""
    table = pq.read_table(f"{feeds_dir}/{feed.name}.parquet")
    return sorted(set(collect_sorted_rows(table, "received_at", "file_id", "content")))


def read_order_records(feeds_dir):
    return [
        (file_id, record_no, *record)
        for _, file_id, content in read_feed_files(feeds_dir, feeds.ORDER_FILES)
        for record_no, record in enumerate(read_csv(content)[1] or [], start=1)
    ]


def run_parser(spark, parser, contents, **options):
    files_df = make_feed_df(
        spark, feeds.ORDER_FILES, rows_with_values("content", *contents)
    )
    rows = (
        parser(files_df, **options)
        .orderBy("file_id")
        .select("verdict", "records")
        .collect()
    )
    return [tuple(row) for row in rows]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_order_records_match_reference_parser(spark, folder):
    assert collect_sorted_rows(scan_orders_csv(spark, folder)) == sorted(
        read_order_records(folder)
    )


def test_file_validation_matches_reference_parsers(spark, folder):
    cases = (
        ("orders", feeds.ORDER_FILES, read_csv),
        ("products", feeds.CATALOG_FILES, read_json),
    )
    expected = [
        (source, file_id, status, None if records is None else len(records))
        for source, feed, parser in cases
        for _, file_id, content in read_feed_files(folder, feed)
        for status, records in [parser(content)]
    ]
    assert collect_sorted_rows(validate_source_files(spark, folder)) == sorted(expected)


def test_random_csv_matches_reference_parser(spark):
    rng = random.Random(5)
    headers = ["a,b", "b,x,a", '"a","b",a', "\ufeff\r\na,b,c,d", "a", " a,b"]
    tokens = ["x", "é ", ",", ",", '"', '""', '"q,\r\n"', "\n", "\r\n", "NA", "\\"]
    contents = [
        rng.choice(headers)
        + rng.choice(["\n", "\r\n"])
        + "".join(rng.choices(tokens, k=size % 12))
        for size in range(1500)
    ]
    expected = [read_csv(content, "ab") for content in contents]
    assert {status for status, _ in expected} == {"ok", "malformed", "missing_field"}
    assert (
        run_parser(spark, deliveries.parse_csv_files, contents, fields="ab") == expected
    )


def test_parses_large_csv_files_and_fields(spark):
    long_field = 'a "b",\n' * 50_000
    contents = [
        "a,b\n" + "1,2\n" * 100_000,
        'a,b\n1,"' + long_field.replace('"', '""') + '"',
    ]
    assert run_parser(spark, deliveries.parse_csv_files, contents, fields="ab") == [
        ("ok", [("1", "2")] * 100_000),
        ("ok", [("1", long_field)]),
    ]


def test_json_must_be_single_document_with_root_list(spark):
    cases = {
        '\n{"x": 1, "produits": []} ': "ok",
        "\xa0\t": "empty",
        '{"produits": []} trailing': "malformed",
        '{"produits": []}{"produits": []}': "malformed",
        '{"produits": []}, 1': "malformed",
        '{"produits": []}]': "malformed",
        "{'produits': []}": "malformed",
        '{"produits": [{"a": NaN}]}': "malformed",
        '{"produits": [{"a": 1},]}': "malformed",
        '{"produits": [{"a": 1}, {"a"': "malformed",
        '{"Produits": []}': "missing_field",
        '{"produits": {"a": 1}}': "missing_field",
        '{"produits": "[]"}': "missing_field",
        '{"produits": null}': "missing_field",
        '[{"produits": []}]': "missing_field",
        "null": "missing_field",
    }
    result = run_parser(spark, deliveries.parse_json_files, cases, fields="a")
    assert dict(zip(cases, (status for status, _ in result))) == cases


def test_json_values_parse_as_strings_and_non_objects_as_nulls(spark):
    objects = [
        {"a": "é\n"},
        {"a": True},
        {"a": 1.5},
        {"a": {"b": [1]}},
        {"A": 1},
        {"a": ""},
    ]
    non_objects = [None, 3, "", '{"a": "inside a string"}', [{"a": 1}]]
    files_df = make_feed_df(
        spark,
        feeds.CATALOG_FILES,
        rows_with_values("content", catalog(*objects), catalog(*objects, *non_objects)),
    )
    records_df = deliveries.explode_accepted_records(
        deliveries.parse_json_files(files_df, fields="a")
    )
    expected = ["é\n", "true", "1.5", '{"b":[1]}', None, ""]
    values = [
        value
        for _, _, value in collect_sorted_rows(records_df, "file_id", "record_no", "a")
    ]
    assert values == [*expected, *expected, *[None] * len(non_objects)]


def test_ingests_directory_and_quarantines_rejected_files(
    spark, tmp_path, warehouse, caplog
):
    input_dir = tmp_path / "order_files"
    input_dir.mkdir()
    (input_dir / "a é+1.csv").write_bytes(
        ("\ufeff" + make_order_csv("A", "B")).encode()
    )
    (input_dir / "b.csv").write_text("")
    (input_dir / "c.csv").write_text("id_commande\nC")

    with caplog.at_level(logging.ERROR):
        files_df = ingest_files(
            warehouse, "orders", Sources(spark, tmp_path).open(feeds.ORDER_FILES), "x"
        )

    records_df = deliveries.explode_accepted_records(files_df)
    assert collect_sorted_rows(records_df, "file_id", "record_no", "id_commande") == [
        (1, 1, "A"),
        (1, 2, "B"),
    ]
    assert collect_sorted_rows(
        warehouse.read(REFUSED_FILES), "file_id", "verdict", "content"
    ) == [
        (2, "empty", None),
        (3, "missing_field", "id_commande\nC"),
    ]
    assert "b.csv: empty" in caplog.text and "c.csv: missing_field" in caplog.text


@pytest.mark.parametrize("source_name", ["orders", "products"])
def test_logs_every_rejected_file(spark, warehouse, caplog, source_name):
    files_df = make_feed_df(spark, feeds.ORDER_FILES, [{"content": '"broken'}] * 150)
    ingest_files(warehouse, source_name, files_df, "x")
    errors = {
        record.message for record in caplog.records if record.levelno == logging.ERROR
    }
    assert errors == {
        f"Refused {source_name} file {n}: malformed" for n in range(1, 151)
    }
    assert warehouse.folder(REFUSED_FILES) in caplog.text


def test_json_prices_preserve_precision(spark):
    prices = [
        "123456789012.123456",
        "999999999999.999999",
        "-1.23456789012123456E+11",
        "7",
    ]
    templates = [
        '"prix_catalogue":{}',
        '"prix_catalogue": "{}"',
        '"nom":1,\n"prix\\u005Fcatalogue" : {}',
    ]
    records = (
        "{" + template.format(price) + "}" for template in templates for price in prices
    )
    document = '{"produits": [' + ",".join(records) + "]}"
    ((_, parsed_records),) = run_parser(spark, deliveries.parse_json_files, [document])
    assert [record.prix_catalogue for record in parsed_records] == prices * 3
