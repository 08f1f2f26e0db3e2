"""The star schema for marts, reports and models, read from a warehouse or derived from feeds."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsouk import schema
from starsouk.cleaning import customers
from starsouk.cleaning.cities import Gazetteer
from starsouk.model import dimensions
from starsouk.model.calendar import build_date_dimension
from starsouk.model.fact import get_accepted_orders
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.ranking import first_per_key
from starsouk.operators.skew import find_hot_keys, salted_join
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.table import Table
from starsouk.storage.warehouse import Warehouse

_LOCATION_COLUMNS = ["id_region", "ville_livraison"]
_ORDER_COLUMNS = [
    *(
        name
        for name in schema.FACT_ORDERS.columns
        if name not in ("id_fait", *_LOCATION_COLUMNS)
    ),
    "received_at",
]
_UNKNOWN_LOCATION = {
    "region_admin": schema.UNKNOWN_REGION,
    **dict.fromkeys(
        ("nom_ville_standard", "province", "zone_geo"), schema.UNKNOWN_PLACE
    ),
}


class StarSchema:
    """The fact table and its dimensions. Surrogate keys are optional, as no join uses them.

    ``orders`` and ``customers`` omit the city and region columns, which ``located_orders`` and
    ``located_customers`` include. ``accounts`` has the first customer loaded for each non-blank ID,
    and ``customer_history`` has one row per ID and version. ``whole_orders`` has the same rows as
    ``located_orders`` and is intended for queries that read most columns.
    """

    calendar: DataFrame
    regions: DataFrame
    products: DataFrame
    customers: DataFrame
    located_customers: DataFrame
    accounts: DataFrame
    customer_history: DataFrame
    orders: DataFrame
    located_orders: DataFrame
    whole_orders: DataFrame

    def with_orders(self, facts: DataFrame) -> StarSchema:
        """Return a copy with the fact rows replaced, e.g. by staged rows or a subset of months."""
        star = copy(self)
        star.located_orders = star.whole_orders = facts
        star.orders = facts.drop(*_LOCATION_COLUMNS)
        return star

    def dated(self, facts: DataFrame) -> DataFrame:
        """Join facts to the date dimension, dropping rows outside its date range."""
        return facts.join(broadcast_if_small(self.calendar), "id_temps")

    def placed(self, facts: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Join facts to the region dimension by delivery city.

        Unmatched rows are dropped, or given placeholder names if ``keep_unknown`` is set.
        """
        regions = broadcast_if_small(self.regions)
        if keep_unknown:
            return facts.join(regions, "id_region", "left").fillna(_UNKNOWN_LOCATION)
        return facts.join(regions, "id_region")

    def enrich(
        self, facts: DataFrame, table: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join order-level facts to a customer or product table, salting hot keys."""
        hot_keys = find_hot_keys(self._order_keys(), key)
        return salted_join(
            facts, table, key, row_id="id_commande", how=how, hot=hot_keys
        )

    def _order_keys(self) -> DataFrame:
        """Return a cheap-to-scan DataFrame with the orders' customer and product distribution."""
        return self.orders


class DerivedStarSchema(StarSchema):
    """A star schema derived lazily from raw feeds. A query opens only the feeds it needs."""

    def __init__(self, sources: Sources) -> None:
        self.sources = sources
        self._settings = sources.settings

    def _order_keys(self) -> DataFrame:
        return self.sources.open(feeds.ORDERS).fillna("")

    @cached_property
    def _gazetteer(self) -> Gazetteer:
        return Gazetteer.of(self.sources)

    @cached_property
    def calendar(self) -> DataFrame:
        return build_date_dimension(self.sources.spark, self._settings.calendar)

    @cached_property
    def regions(self) -> DataFrame:
        return self._gazetteer.regions

    @cached_property
    def products(self) -> DataFrame:
        latest = dimensions.get_latest_products(
            self.sources.open(feeds.PRODUCTS), self._settings
        )
        return latest.selectExpr(*schema.PRODUCT_ATTRIBUTES)

    @cached_property
    def customers(self) -> DataFrame:
        raw = self.sources.open(feeds.CUSTOMERS)
        validated = customers.validate_fields(
            raw, self.sources.run_date, self._settings
        )
        return customers.deduplicate_by_email(validated).drop("nom", "prenom", "ville")

    @cached_property
    def located_customers(self) -> DataFrame:
        raw = self.sources.open(feeds.CUSTOMERS)
        return customers.clean_customers(
            raw, self._gazetteer, self.sources.run_date, self._settings
        )

    @cached_property
    def accounts(self) -> DataFrame:
        customers_with_id = self.customers.filter("id_client != ''")
        return first_per_key(
            customers_with_id, ["id_client"], customers.latest_signup_ordering()
        )

    @cached_property
    def customer_history(self) -> DataFrame:
        run_date = self.sources.run_date
        extract = first_per_key(
            self.located_customers, ["id_client"], customers.latest_signup_ordering()
        )
        updates = customers.clean_updates(
            self.sources.open(feeds.CUSTOMER_UPDATES),
            self._gazetteer,
            run_date,
            self._settings,
        )
        changes = dimensions.to_initial_changes(extract, lit(run_date)).unionByName(
            updates
        )
        return dimensions.build_customer_versions(changes)

    @cached_property
    def orders(self) -> DataFrame:
        return get_accepted_orders(self.sources.open(feeds.ORDERS)).selectExpr(
            *_ORDER_COLUMNS
        )

    @cached_property
    def located_orders(self) -> DataFrame:
        return self._located(get_accepted_orders(self.sources.open(feeds.ORDERS)))

    @cached_property
    def whole_orders(self) -> DataFrame:
        return self._located(
            get_accepted_orders(self.sources.open(feeds.ORDERS), wide=True)
        )

    def _located(self, accepted_orders: DataFrame) -> DataFrame:
        with_location = self._gazetteer.locate(accepted_orders, "ville_livraison")
        return with_location.selectExpr(*_ORDER_COLUMNS, *_LOCATION_COLUMNS)


class StoredStarSchema(StarSchema):
    """A star schema read from a warehouse. Each table reflects its state at first access."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def _read(self, table: Table, hidden: bool = False) -> DataFrame:
        self.warehouse.require(table)
        return self.warehouse.read(table, hidden=hidden)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read(schema.DIM_DATE)

    @cached_property
    def regions(self) -> DataFrame:
        return self._read(schema.DIM_REGION)

    @cached_property
    def products(self) -> DataFrame:
        return self._read(schema.DIM_PRODUCT)

    @cached_property
    def customers(self) -> DataFrame:
        return self.located_customers.drop("ville", "region_admin", "zone_geo")

    @cached_property
    def located_customers(self) -> DataFrame:
        return self._read(schema.DIM_CUSTOMER).filter("est_courant")

    @cached_property
    def accounts(self) -> DataFrame:
        return first_per_key(
            self.customers.filter("id_client != ''"), ["id_client"], ["sk_client"]
        )

    @cached_property
    def customer_history(self) -> DataFrame:
        versions = self._read(schema.DIM_CUSTOMER)
        return first_per_key(versions, ["id_client", "version"], ["sk_client"])

    @cached_property
    def orders(self) -> DataFrame:
        return self.located_orders.drop(*_LOCATION_COLUMNS)

    @cached_property
    def located_orders(self) -> DataFrame:
        facts = self._read(schema.FACT_ORDERS, hidden=True)
        return facts.selectExpr(*_ORDER_COLUMNS, *_LOCATION_COLUMNS)

    @cached_property
    def whole_orders(self) -> DataFrame:
        return self.located_orders


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open the star schema at ``location``: a built warehouse or a directory of raw feeds."""
    warehouse = Warehouse(spark, location)
    if warehouse.exists(schema.FACT_ORDERS):
        return StoredStarSchema(warehouse)
    return DerivedStarSchema(Sources(spark, location))
