"""Parse and validate delivered files, one per row, accepting or rejecting each as a whole.

Manually created files each have their own header and errors, whereas Spark's file readers assume a
shared header and parse malformed files permissively. This module uses column expressions to parse
each file into a ``verdict`` and, if that is ``ok``, its ``records``. The rejection reasons are:

``empty``
    the content is null or only whitespace
``malformed``
    an unclosed quote, a record with more fields than the header, or not exactly one JSON document
``missing_field``
    a required column or the root array is missing
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starsouk.functions.text import or_blank, strip
from starsouk.operators.frames import evaluate_once
from starsouk.schema import ORDER_FIELDS, PRODUCT_FIELDS

ACCEPTED = "ok"
CATALOG_ROOT = "produits"

# Possessive quantifiers keep matching linear in time and constant in stack space.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at a path as ``(file_id, path, received_at, content)``.

    ``file_id`` is assigned in path order and ``received_at`` is the file's modification time.
    """
    raw_files = spark.read.text(path, wholetext=True)
    # Spark lists empty files but does not scan them; the listing keeps them in the result.
    listing = spark.createDataFrame(
        list(enumerate(sorted(raw_files.inputFiles()), start=1)),
        "file_id bigint, path string",
    )
    contents = raw_files.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("content"),
    )
    normalized_path = {"path": regexp_replace("path", r"\A(\w+):///", "$1:/")}
    return listing.withColumns(normalized_path).join(
        contents.withColumns(normalized_path), "path", "left"
    )


def _with_validation_status(
    files: DataFrame,
    envelope: Sequence[str],
    malformed: Column,
    complete: Column,
    records: Column,
) -> DataFrame:
    status = (
        when(strip(or_blank("content")) == "", "empty")
        .when(malformed, "malformed")
        .when(complete, ACCEPTED)
        .otherwise("missing_field")
    )
    is_accepted = col("verdict") == ACCEPTED
    return evaluate_once(files, verdict=status).select(
        *envelope,
        "verdict",
        when(is_accepted, records).alias("records"),
        when(~is_accepted, col("content")).alias("content"),
    )


def _unquote(field: Column) -> Column:
    quoted = regexp_extract(field, rf'\A"({_QUOTED_TEXT})"', 1)
    trailing = regexp_replace(field, rf'\A"{_QUOTED_TEXT}"', "")
    unquoted = concat(replace(quoted, lit('""'), lit('"')), trailing)
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_csv_files(
    files: DataFrame, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Deduplicate, validate and parse CSV files, resolving ``fields`` against each file's header.

    Values are unquoted but otherwise unchanged; missing trailing fields become ``''``.
    A byte order mark and empty lines are skipped. Only rejected files keep their ``content``.
    """
    text = regexp_replace("content", "\\A\ufeff", "")
    lines = array_remove(regexp_extract_all(text, lit(rf"\G{_RECORD}"), 1), "")
    csv_rows = col("grid")
    positions = col("places")
    header = get(csv_rows, 0)
    parsed = evaluate_once(
        files.dropDuplicates(["file_id"]), grid=transform(lines, split_fields)
    )
    parsed = evaluate_once(
        parsed,
        places=array(*[array_position(header, name).cast("int") for name in fields]),
    )

    def build_record(values: Column) -> Column:
        columns = [
            or_blank(try_element_at(values, positions[i])) for i in range(len(fields))
        ]
        return struct(*[column.alias(name) for column, name in zip(columns, fields)])

    has_unclosed_quote = ~text.rlike(rf"\A(?:{_RECORD})*+\z")
    has_extra_fields = exists(csv_rows, lambda values: size(values) > size(header))
    return _with_validation_status(
        parsed,
        envelope=files.drop("content").columns,
        malformed=has_unclosed_quote | has_extra_fields,
        complete=array_min(positions) > 0,
        records=transform(F.slice(csv_rows, 2, size(csv_rows)), build_record),
    )


def _is_single_json_document(text: Column) -> Column:
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    # array and append a sentinel that the text cannot contain.
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    trailing_values = F.slice(from_json(wrapped, "array<string>", _STRICT_JSON), 2, 2)
    return trailing_values.eqNullSafe(array(sentinel))


def _quote_numbers(text: Column, key: str) -> Column:
    # Spark converts JSON numbers to strings via a double; quoting them avoids precision loss.
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )
    member_pattern = rf'([{{,]\s*+"{key_pattern}"\s*+:\s*+)(-?\d[\d.eE+-]*+)'
    return regexp_replace(text, member_pattern, '$1"$2"')


def parse_json_files(
    files: DataFrame,
    root: str = CATALOG_ROOT,
    fields: Sequence[str] = PRODUCT_FIELDS,
    exact_numeric_field: str = "prix_catalogue",
) -> DataFrame:
    """Deduplicate, validate and parse JSON files with an array of records under ``root``.

    Strings are unescaped and other values become JSON text; numbers in ``exact_numeric_field`` are
    preserved verbatim. Non-object array elements produce a record of nulls. Only rejected files
    keep their ``content``.
    """
    content = _quote_numbers(col("content"), exact_numeric_field)
    record_type = f"struct<{', '.join(f'{name}: string' for name in fields)}>"

    def parse_array(element_type: str) -> Column:
        return from_json(content, f"{root} array<{element_type}>", _STRICT_JSON)[root]

    def parse_record(text: Column, element: Column) -> Column:
        is_string = schema_of_variant(element).eqNullSafe("STRING")
        return when(~is_string, from_json(text, record_type))

    # One mistyped element nulls the whole typed array, so fall back to parsing each element.
    fallback_records = zip_with(
        parse_array("string"), coalesce(parse_array("variant"), array()), parse_record
    )
    parsed = evaluate_once(
        files.dropDuplicates(["file_id"]),
        listed=coalesce(parse_array(record_type), fallback_records),
    )
    return _with_validation_status(
        parsed,
        envelope=files.drop("content").columns,
        malformed=~_is_single_json_document(col("content")),
        complete=col("listed").isNotNull(),
        records=col("listed"),
    )


def explode_accepted_records(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, with a 1-based ``record_no`` per file."""
    records = parsed.select("received_at", "file_id", posexplode("records"))
    return records.selectExpr("received_at", "file_id", "pos + 1 AS record_no", "col.*")


def refused_files(parsed: DataFrame) -> DataFrame:
    """Return the rejected files with their content and validation status."""
    return parsed.filter(col("verdict") != ACCEPTED).drop("records")
