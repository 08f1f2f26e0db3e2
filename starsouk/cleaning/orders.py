"""The rules for the order feed.

The first copy of an order id decides, valid or not: later copies are duplicates even when the
first one is rejected. Rules are applied by tagging each row with the first one it fails, so
that clean rows, rejects and counters all come from one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from starsouk.functions.dates import parse_date
from starsouk.functions.numbers import fits_sql_type, parse_number
from starsouk.functions.text import or_default, recode
from starsouk.operators.frames import evaluate_once, union_all
from starsouk.operators.ranking import first_of_few_copies, first_per_key
from starsouk.operators.skew import find_hot_keys, with_group_totals
from starsouk.schema import (
    FACT_ORDERS,
    ORDER_FIELDS,
    RETURNED,
    UNKNOWN_COURIER,
    UNKNOWN_STATUS,
)

# The ways in which order and delivery dates are written, in the order they are tried.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "MMM d yyyy", "d-M-yyyy", "yyyy/M/d")

# The controlled list of statuses, each with the spellings that stand for it.
STATUS_ALIASES = {
    "livree": ("livree", "ok", "done", "oui", "1", "validated"),
    "en_cours": ("en_cours",),
    "annulee": ("annulee", "ko"),
    "retournee": ("retournee",),
    "en_preparation": ("en_preparation",),
    "expedie": ("expedie",),
}

DUPLICATE = "duplicate"
BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"
BAD_PRICE = "bad_price"
OUT_OF_RANGE = "out_of_range"

_FIELD_BY_REJECTION_REASON = {
    BAD_DATE: "date_commande",
    BAD_QUANTITY: "quantite",
    BAD_PRICE: "prix_unitaire",
}


def apply_validation_rules(rows: DataFrame) -> DataFrame:
    """Add the parsed ``order_date``, ``quantity``, ``unit_price`` and ``amount``, and ``reason``.

    ``reason`` is the first rule that the row fails, or null. ``out_of_range`` marks a clean
    order with a measure too large for the fact table.
    """
    quantity = col("quantity")
    unit_price = col("unit_price")
    types = FACT_ORDERS.columns
    parsed = evaluate_once(
        rows,
        order_date=parse_date("date_commande", DATE_FORMATS),
        quantity=parse_number(col("quantite")),
        unit_price=parse_number(col("prix_unitaire")),
    )
    priced = evaluate_once(
        parsed, amount=bround(quantity * unit_price, 2).cast("decimal(26,2)")
    )
    storable = (
        fits_sql_type(quantity, types["quantite"])
        & fits_sql_type(unit_price, types["prix_unitaire"])
        & fits_sql_type(col("amount"), types["montant_ligne"])
    )
    is_duplicate = col("is_duplicate") if "is_duplicate" in rows.columns else lit(False)
    return priced.withColumn(
        "reason",
        when(is_duplicate, DUPLICATE)
        .when(isnull("order_date"), BAD_DATE)
        .when(quantity.isNull() | (quantity <= 0), BAD_QUANTITY)
        .when(unit_price.isNull() | (unit_price <= 0), BAD_PRICE)
        .when(~storable, OUT_OF_RANGE),
    )


def deduplicate_and_validate(raw: DataFrame, wide: bool = False) -> DataFrame:
    """The first copy of every order, with :func:`apply_rules`.

    Runs no job by itself, unless ``wide`` says that most columns will be read: it then pays to
    find the repeated ids first.
    """
    text = raw.fillna("", ORDER_FIELDS)
    deduplicate = first_of_few_copies if wide else first_per_key
    return apply_validation_rules(deduplicate(text, ["id_commande"], ["line_no"]))


def _normalize_raw_orders(raw: DataFrame) -> DataFrame:
    line_no = coalesce("line_no", raise_error("An order has no line_no"))
    return raw.fillna("", ORDER_FIELDS).withColumn("line_no", line_no)


def _with_first_line_no(rows: DataFrame, received: DataFrame | None) -> DataFrame:
    hot = find_hot_keys(rows, "id_commande")
    if received is not None:
        # An id from an earlier load joins its group as a copy without a line number.
        rows = union_all([rows, received.select("id_commande")])
    totals = {"first_line_no": F.min("line_no"), "_known": F.max(isnull("line_no"))}
    return (
        with_group_totals(rows, "id_commande", totals, row_id="line_no", hot=hot)
        .filter("line_no IS NOT NULL")
        .withColumn("first_line_no", expr("IF(_known, NULL, first_line_no)"))
        .drop("_known")
    )


def _same_line_window(rows: DataFrame, *first: Column) -> WindowSpec:
    """Rows of one id that also share a line number, as when a file is delivered twice."""
    arrival = [name for name in ("received_at",) if name in rows.columns]
    content = xxhash64(*ORDER_FIELDS)
    return Window.partitionBy("line_no", "id_commande").orderBy(
        *first, *arrival, content
    )


def mark_duplicates(raw: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Every raw row, with ``is_duplicate`` and the ``first_line_no`` of its id.

    One row per id is no duplicate, even if several have its lowest line number; a row without a
    line number fails the job. ``received`` lists ``id_commande`` that came in earlier loads. All
    rows of these are duplicates, without a first line.
    """
    is_repeat = row_number().over(_same_line_window(raw)) > 1
    is_later = expr("first_line_no IS DISTINCT FROM line_no")
    rows = _with_first_line_no(_normalize_raw_orders(raw), received)
    return rows.withColumn("is_duplicate", is_later | is_repeat)


def mark_duplicates_range_partitioned(
    raw: DataFrame, received: DataFrame | None = None
) -> DataFrame:
    """:func:`mark_duplicates`, range-partitioned by line, from a single shuffle of whole rows.

    Later copies are found from ids and line numbers alone. A marker for each travels with the rows
    and sorts just before the copy that it condemns.
    """
    text = _normalize_raw_orders(raw)
    lines = _with_first_line_no(text.select("id_commande", "line_no"), received)
    markers = lines.filter("first_line_no IS DISTINCT FROM line_no").selectExpr(
        "*", "true AS _marker"
    )
    rows = text.selectExpr("*", "line_no AS first_line_no", "false AS _marker")
    copies = _same_line_window(raw, desc("_marker"))
    so_far = copies.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = {
        "is_duplicate": row_number().over(copies) > 1,
        "first_line_no": F.first("first_line_no").over(so_far),
    }
    ranges = union_all([rows, markers]).repartitionByRange("line_no", "id_commande")
    return ranges.withColumns(marks).filter("NOT _marker").drop("_marker")


def validate_orders(raw: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Every raw row, with :func:`mark_duplicates` and :func:`apply_rules`."""
    return apply_validation_rules(mark_duplicates(raw, received))


def is_clean() -> Column:
    """Whether a screened row passes the duplicate, date, quantity and price rules."""
    return coalesce("reason", lit(OUT_OF_RANGE)) == OUT_OF_RANGE


def normalize_status(text: Column | str) -> Column:
    """A typed status as one of the controlled list, else ``inconnu``."""
    return recode(text, STATUS_ALIASES, UNKNOWN_STATUS)


def return_flag(status: str) -> Column:
    """1 where the normalized status says that the order came back, else 0."""
    return (col(status) == RETURNED).cast("smallint")


def with_clean_values(screened: DataFrame) -> DataFrame:
    """Replace the raw text of screened rows by typed and normalized values, except the city."""
    return screened.withColumns(
        {
            "date_commande": col("order_date"),
            "date_livraison": parse_date("date_livraison", DATE_FORMATS),
            "quantite": col("quantity"),
            "prix_unitaire": col("unit_price"),
            "montant_ligne": col("amount"),
            "statut": normalize_status("statut"),
            "id_livreur": or_default("id_livreur", UNKNOWN_COURIER),
        }
    ).withColumn("a_retour", return_flag("statut"))


def rejection_details() -> dict[str, Column]:
    """For screened rows: the line that a duplicate repeats and the text that failed a rule."""
    reason = col("reason")
    faults = [
        when(reason == rule, col(field))
        for rule, field in _FIELD_BY_REJECTION_REASON.items()
    ]
    return {
        "first_line_no": when(reason == DUPLICATE, col("first_line_no")),
        "bad_value": coalesce(*faults),
    }


def order_audit_metrics(status: str = "statut") -> dict[str, Column]:
    """Aggregates over screened rows with clean values, each among the rows left at its step."""
    reason = coalesce("reason", lit(""))
    is_dated = ~reason.isin(DUPLICATE, BAD_DATE)
    return {
        "rows_in": count("*"),
        "duplicates": count_if(reason == DUPLICATE),
        "bad_dates": count_if(reason == BAD_DATE),
        "unknown_couriers": count_if(is_dated & (col("id_livreur") == UNKNOWN_COURIER)),
        "bad_quantities": count_if(reason == BAD_QUANTITY),
        "bad_prices": count_if(reason == BAD_PRICE),
        "unknown_statuses": count_if(is_clean() & (col(status) == UNKNOWN_STATUS)),
        "rows_out": count_if(is_clean()),
    }
