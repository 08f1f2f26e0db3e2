"""Lossless, order-preserving readers and writers for bulk CSV and JSON extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    min_by,
    row_number,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
)

from starsouk.functions.text import or_blank
from starsouk.operators.frames import evaluate_once
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.numbering import with_running_total, number_rows
from starsouk.sources import csv_records, deliveries
from starsouk.sources.feeds import Feed, SourceError
from starsouk.storage.scratch import materialize, staging

RECORDS_PER_DOCUMENT = 10_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_header(spark: SparkSession, path: str) -> list[str]:
    line = csv_records.strip_line_ending("value")
    is_malformed = csv_records.ends_in_quotes(line) | line.contains("\r")
    lines = csv_records.read_lines(spark, path).filter(line != "")
    first_row = lines.select(is_malformed, deliveries.split_fields(line)).first()
    if first_row is None or first_row[0]:
        raise SourceError(
            f"{path} does not begin with a header line that ends in LF or CRLF"
        )
    return first_row[1]


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of part files, as string columns plus ``line_no``.

    A header is required. Empty and missing trailing fields become ``''``; ``NA``, padding and
    leading zeros are preserved. Raises ``SourceError`` on unclosed quotes, records with extra
    fields or mismatched headers. Files are split across tasks, and only one row per split is sorted.
    """
    header = _read_header(spark, path)
    fields = col("_fields")
    records = evaluate_once(
        csv_records.read_records(spark, path),
        _fields=deliveries.split_fields(col("value")),
    )
    staged = materialize(
        records.select(
            *(or_blank(get(fields, i)).alias(f"field_{i}") for i in range(len(header))),
            "_split",
            "_row",
            (fields == lit(header)).alias("is_header"),
            (array_size(fields) > len(header)).alias("is_overlong"),
        )
    )
    is_first_split = (
        row_number().over(Window.partitionBy("_split.file_path").orderBy("_split")) == 1
    )
    splits = (
        staged.groupBy("_split")
        .agg(
            F.min("_row").alias("first"),
            count("*").alias("size"),
            min_by("is_header", "_row").alias("is_header"),
            expr("min(IF(is_overlong, _row, NULL)) AS overlong"),
        )
        .withColumn("headers", is_first_split.cast("int"))
        .withColumns({"first": expr("first + headers"), "size": expr("size - headers")})
    )
    splits = with_running_total(splits, ["_split"], "size").withColumn(
        "shift", expr("running_total - size - first + 1")
    )
    _check_splits(splits, path)
    # Grouping tells Spark the join key is unique, so a small file keeps a small size estimate.
    offsets = splits.groupBy("_split").agg(
        F.max("first").alias("first"), F.max("shift").alias("shift")
    )
    return (
        staged.join(broadcast_if_small(offsets), "_split")
        .filter("_row >= first")
        .select(
            *(
                col(f"field_{header.index(name)}").alias(name)
                for name in _get_field_names(header)
            ),
            expr("_row + shift AS line_no"),
        )
    )


def _get_field_names(header: list[str]) -> list[str]:
    return [name for name in dict.fromkeys(header) if name not in ("", "line_no")]


def _check_splits(splits: DataFrame, path: str) -> None:
    has_header_mismatch = expr("headers = 1 AND NOT is_header")
    mismatched_path, overlong_line_no = splits.agg(
        F.min(when(has_header_mismatch, col("_split.file_path"))),
        expr("min(overlong + shift)"),
    ).first()
    if mismatched_path:
        raise SourceError(f"{mismatched_path} has another header than the other parts")
    if overlong_line_no:
        raise SourceError(
            f"Record {overlong_line_no} of {path} has more fields than the header"
        )


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON product catalog file or directory as string columns plus ``line_no``.

    A malformed document or a missing root array raises ``SourceError`` rather than producing an
    empty catalog.
    """
    parsed = materialize(
        deliveries.parse_json_files(deliveries.read_folder(spark, path))
    )
    rejected_file = deliveries.refused_files(parsed).select("path", "verdict").first()
    if rejected_file:
        raise SourceError(
            f"{rejected_file.path} is not a document with a list under "
            f"{deliveries.CATALOG_ROOT!r}: {rejected_file.verdict}"
        )
    line_no = shiftleft("file_id", 32) + col("record_no")
    return deliveries.explode_accepted_records(parsed).withColumn("line_no", line_no)


def write_csv(rows: DataFrame, feed: Feed, path: str) -> None:
    """Write a feed's fields to a new directory of CSV part files, ordered by ``line_no``."""
    ordered = rows.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select(*feed.fields).write.options(**_CSV_DIALECT).csv(path)


@staging()
def write_json(rows: DataFrame, feed: Feed, path: str) -> None:
    """Write a feed's fields to a new directory of JSON documents, ordered by ``line_no``.

    Each document holds at most :data:`RECORDS_PER_DOCUMENT` records.
    """
    entries = collect_list(struct("place", struct(*feed.fields).alias("record")))
    content = struct(sort_array(entries)["record"].alias(deliveries.CATALOG_ROOT))
    json_text = to_json(content, {"ignoreNullFields": "false"}).alias("value")
    numbered = number_rows(rows, ["line_no"], "place")
    if numbered.isEmpty():
        documents = numbered.agg(json_text)
    else:
        documents = (
            numbered.groupBy(
                expr(f"(place - 1) div {RECORDS_PER_DOCUMENT}").alias("document_no")
            )
            .agg(json_text)
            .repartitionByRange("document_no")
            .sortWithinPartitions("document_no")
        )
    documents.select("value").write.option("maxRecordsPerFile", 1).text(path)
