"""Row-level cleaning rules for catalogue records. No rows are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when

from starsouk.functions.dates import parse_date
from starsouk.functions.measures import or_zero
from starsouk.functions.numbers import assign_band, parse_number
from starsouk.functions.text import parse_flag, tidy
from starsouk.operators.frames import evaluate_once, aggregate_counters
from starsouk.schema import PRODUCT_DESCRIPTORS
from starsouk.settings import DEFAULTS, Settings

# Price bands in dirhams, as (lower bound, label), and the label for a price of 0.
PRICE_BANDS = (
    (0, "< 100 MAD"),
    (100, "100-500 MAD"),
    (500, "500-1000 MAD"),
    (1000, "1000-5000 MAD"),
    (5000, "> 5000 MAD"),
)
NO_PRICE_BAND = "Non renseigné"


def clean_products(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize the descriptors present, parse the flag, date and price, and assign a price band.

    An unparseable price becomes 0 and sets ``prix_manquant``; a negative price has no band.
    """
    price = or_zero("_price")
    return (
        evaluate_once(raw_df, _price=parse_number(col("prix_catalogue")))
        .withColumns(
            {
                **{
                    name: tidy(name)
                    for name in PRODUCT_DESCRIPTORS
                    if name in raw_df.columns
                },
                "prix_catalogue": price,
                "prix_manquant": isnull("_price").cast("smallint"),
                "tranche_prix": when(price == 0, NO_PRICE_BAND).otherwise(
                    assign_band(price, PRICE_BANDS)
                ),
                "actif": parse_flag(col("actif")),
                "date_creation": parse_date("date_creation", settings.product_dates),
            }
        )
        .drop("_price")
    )


def product_audit(cleaned_df: DataFrame) -> DataFrame:
    """Count input and output rows, inactive products and missing prices."""
    counters = {
        "rows_in": count("*"),
        "inactive": count_if(~col("actif")),
        "missing_prices": count_if(col("prix_manquant") == 1),
        "rows_out": count("*"),
    }
    return aggregate_counters(cleaned_df, counters, "rule", "n_rows")
