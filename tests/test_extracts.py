"""Test that bulk extracts preserve all values and record order."""

import csv
import io
import random

import pytest

from starsouk.sources import extracts, feeds
from starsouk.sources.feeds import SourceError
from starsouk.sources.locations import Sources
from tests.odd_rows import rows_with_values
from tests.support import make_feed_df, collect_sorted_rows

SINGLE_LINE_STRINGS = [
    *(
        "NA",
        "null",
        "007",
        " padded\t",
        " ",
        "",
        None,
        "#1",
        "é\U0001f381",
        "\ufeffmark",
    ),
    *('"', '""', 'x "y", z', "a,b", "back\\slash\\", '\\"', "nul\0byte", "\0"),
]
MULTILINE_STRINGS = ["two\nlines", "\n", "dos\r\nend", "lone\rreturn", '"\n"']


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_STRINGS, SINGLE_LINE_STRINGS + MULTILINE_STRINGS]
)
def test_csv_round_trip(spark, tmp_path, texts):
    rows = [dict.fromkeys(feeds.CITIES.fields, text) for text in texts]
    extracts.write_csv(
        make_feed_df(spark, feeds.CITIES, rows), feeds.CITIES, f"{tmp_path}/x.csv"
    )
    actual = collect_sorted_rows(
        extracts.read_csv(spark, f"{tmp_path}/x.csv"), "line_no", *feeds.CITIES.fields
    )
    num_fields = len(feeds.CITIES.fields)
    assert actual == [
        (n, *[text or ""] * num_fields) for n, text in enumerate(texts, start=1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_json_round_trip_across_multiple_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "RECORDS_PER_DOCUMENT", 2)
    texts = SINGLE_LINE_STRINGS + MULTILINE_STRINGS
    df = make_feed_df(spark, feeds.PRODUCTS, rows_with_values("nom", *texts))
    extracts.write_json(df, feeds.PRODUCTS, f"{tmp_path}/x.json")
    actual = collect_sorted_rows(
        extracts.read_json(spark, f"{tmp_path}/x.json"), "line_no", "nom"
    )
    assert [name for _, name in actual] == texts


def test_large_csv_is_split_and_preserves_record_order(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    lines = [f'"{n}",5" nail' for n in range(1, 3001)]
    (tmp_path / "x.csv").write_bytes("\r\n".join(["\ufeffn,item", *lines]).encode())
    df = extracts.read_csv(spark, f"{tmp_path}/x.csv")
    assert collect_sorted_rows(df, "line_no", "n", "item") == [
        (n, str(n), '5" nail') for n in range(1, 3001)
    ]
    assert len(df.inputFiles()) > 8


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path, text):
    content = f'\ufeff"a",b\n"{text}",1\n\nshort\n'
    (tmp_path / "short.csv").write_text(content)
    df = extracts.read_csv(spark, f"{tmp_path}/short.csv")
    assert collect_sorted_rows(df, "line_no", "a", "b") == [
        (1, text, "1"),
        (2, "short", ""),
    ]

    (tmp_path / "long.csv").write_text(content + "1,,3\n")
    with pytest.raises(SourceError, match="Record 3 .* more fields"):
        extracts.read_csv(spark, f"{tmp_path}/long.csv")


def test_resolves_columns_by_name_and_allows_missing_optional_columns(spark, tmp_path):
    columns = ["extra", *reversed(feeds.CUSTOMERS.fields[:-1])]
    (tmp_path / "people.csv").write_text(
        ",".join(columns) + "\n" + ",".join(columns).upper()
    )
    sources = Sources(spark, tmp_path, paths={"raw_customers": tmp_path / "people.csv"})
    expected = (1, *[name.upper() for name in feeds.CUSTOMERS.fields[:-1]], None)
    assert collect_sorted_rows(sources.open(feeds.CUSTOMERS)) == [expected]


def test_missing_files_columns_and_root_keys_raise_source_error(spark, tmp_path):
    (tmp_path / "raw_cities.csv").write_text("code_ville\nV1")
    (tmp_path / "raw_products.json").write_text('{"articles": []}')
    sources = Sources(spark, tmp_path, paths={"city_variants": tmp_path / "absent.csv"})
    expected_errors = {
        feeds.ORDERS: "has no raw_orders",
        feeds.CITY_VARIANTS: "is not at",
        feeds.CITIES: "lacks the columns",
        feeds.PRODUCTS: "list under 'produits'",
    }
    for feed, error_pattern in expected_errors.items():
        with pytest.raises(SourceError, match=error_pattern):
            sources.open(feed)


@pytest.mark.usefixtures("many_partitions")
def test_multiline_csv_parses_correctly_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    rng = random.Random(3)
    single_line = ["x", "", '5" nail', '"a,b"', '"say ""hi"""', '""', '"closed"after']
    multiline = [
        '"two\nlines"',
        '"dos\r\n\r\nend"',
        '"\n"',
        '"a"",\n""b"',
        '",\n,"',
        '"\n,"""',
    ]
    expected = []
    for name, fields in {
        "a": single_line,
        "b": single_line + multiline,
        "c": single_line,
        "d": multiline,
    }.items():
        records = [
            f"{name}{n},{rng.choice(fields)},{rng.choice(fields)}" for n in range(200)
        ]
        if name == "d":
            records[100] = 'long,"' + "line\n" * 1000 + '",end'
        content = "".join(record + rng.choice(["\n", "\r\n"]) for record in records)
        (tmp_path / f"{name}.csv").write_bytes(f"id,one,two\r\n{content}".encode())
        expected += csv.reader(io.StringIO(content, newline=""))
    rows = collect_sorted_rows(
        extracts.read_csv(spark, str(tmp_path)), "line_no", "id", "one", "two"
    )
    assert rows == [(n, *record) for n, record in enumerate(expected, start=1)]


# The files are intentionally malformed.
@pytest.mark.parametrize(
    ("parts", "complaint"),
    [
        (['a,b\n1,2\n3,"open\n' + "4,5\n" * 100], "ends inside a quoted field"),
        (["a,b\n1,2\n", "b,a\n3,4\n"], "another header"),
        (["a,b\r1,2\r"], "header line"),
        ([""], "header line"),
    ],
)
def test_malformed_csv_raises_source_error(spark, tmp_path, parts, complaint):
    for index, content in enumerate(parts):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    with pytest.raises(SourceError, match=complaint):
        extracts.read_csv(spark, str(tmp_path))


def test_logs_fallback_to_built_in_variants(spark, tmp_path, caplog):
    assert Sources(spark, tmp_path).open(feeds.CITY_VARIANTS).count() == 11
    assert "has no city_variants" in caplog.text
