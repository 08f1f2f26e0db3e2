"""Schema definitions for the source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsouk import schema


class SourceError(Exception):
    """Raised when a source is missing or cannot be read as the expected feed."""


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table's schema: typed metadata columns (``envelope``) and string ``fields``."""

    name: str
    envelope: Mapping[str, str]
    fields: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """Data types by column name."""
        return {**self.envelope, **dict.fromkeys(self.fields, "string")}

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def bind(self, df: DataFrame) -> DataFrame:
        """Select and cast the feed's columns, filling missing optional columns with nulls.

        Extra columns are dropped. Raises ``SourceError`` if a required column is missing.
        """
        present = set(df.columns)
        missing = [
            name
            for name in self.types
            if name not in present and name not in self.optional
        ]
        if missing:
            raise SourceError(f"{self.name} lacks the columns {missing}")
        return df.selectExpr(
            *[
                f"CAST({name if name in present else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            ]
        )


_LINE_COLUMNS = {"line_no": "bigint"}
_ARRIVAL_COLUMNS = {"received_at": "timestamp_ntz"}
_FILE_COLUMNS = {"file_id": "bigint", **_ARRIVAL_COLUMNS}

ORDERS = Feed(
    "raw_orders",
    {**_LINE_COLUMNS, **_ARRIVAL_COLUMNS},
    schema.ORDER_FIELDS,
    ("received_at",),
)
CUSTOMERS = Feed(
    "raw_customers", _LINE_COLUMNS, schema.CUSTOMER_FIELDS, ("canal_acquisition",)
)
PRODUCTS = Feed(
    "raw_products",
    _LINE_COLUMNS,
    schema.PRODUCT_FIELDS,
    ("nom", *schema.PRODUCT_DESCRIPTORS),
)
CITIES = Feed("raw_cities", _LINE_COLUMNS, schema.CITY_FIELDS)
CITY_VARIANTS = Feed("city_variants", _LINE_COLUMNS, ("base_ville", "variante"))
SEASON_PERIODS = Feed(
    "season_periods",
    {"period_id": "bigint", "date_debut": "date", "date_fin": "date"},
    ("libelle",),
)
CUSTOMER_UPDATES = Feed(
    "customer_updates",
    {"update_id": "bigint", **_ARRIVAL_COLUMNS, "change_date": "date"},
    (*schema.CUSTOMER_FIELDS, "segment"),
    ("canal_acquisition", "segment"),
)
CATALOG_FILES = Feed("catalog_files", _FILE_COLUMNS, ("path", "content"), ("path",))
ORDER_FILES = Feed("order_files", _FILE_COLUMNS, ("path", "content"), ("path",))

EXTRACTS = (ORDERS, CUSTOMERS, PRODUCTS, CITIES)
DELIVERIES = (ORDER_FILES, CATALOG_FILES)
ALL_FEEDS = (*EXTRACTS, CITY_VARIANTS, SEASON_PERIODS, CUSTOMER_UPDATES, *DELIVERIES)
