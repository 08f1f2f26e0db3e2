"""Incremental aggregates computed directly from the order stream, without a stored fact table.

Orders are attributed to their order date regardless of how late they arrive. Each micro-batch is
aggregated into deltas, which are added to the last stored totals.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from starsouk.cleaning import orders
from starsouk.cleaning.cities import Gazetteer
from starsouk.functions.measures import sum_money, percent, total
from starsouk.model.calendar import get_calendar, is_in_warehouse_calendar
from starsouk.model.fact import with_fact_columns
from starsouk.model.marts import MONTH_COLUMNS, finalize_mart
from starsouk.operators.frames import union_all
from starsouk.operators.joins import broadcast_if_small, filter_by_keys
from starsouk.schema import FACT_ORDERS, MONTHLY_MART
from starsouk.sources import feeds
from starsouk.storage.scratch import materialize, staging
from starsouk.storage.table import Layout, Table
from starsouk.storage.warehouse import Warehouse
from starsouk.streaming.inbox import read_feed_stream, for_each_order_batch

DAYS_UNTIL_CLOSED = 7

# Maps each counter column to the rejection reason it counts.
REJECTION_COUNTERS = {
    "duplicates": orders.DUPLICATE,
    "bad_dates": orders.BAD_DATE,
    "bad_quantities": orders.BAD_QUANTITY,
    "bad_prices": orders.BAD_PRICE,
    "out_of_range": orders.OUT_OF_RANGE,
}

DAILY_CITY_SALES = Table(
    "daily_city_sales",
    {
        "id_temps": "int",
        "id_region": "int",
        "nb_commandes": "bigint",
        "chiffre_affaires": "decimal(20,2)",
        "nb_retours": "bigint",
        "late_orders": "bigint",
        "late_revenue": "decimal(20,2)",
    },
)

LATE_ORDERS = Table(
    "late_orders",
    {
        **{
            name: dtype
            for name, dtype in FACT_ORDERS.columns.items()
            if name != "id_fait"
        },
        "received_at": "timestamp_ntz",
    },
)

ORDER_QUALITY = Table(
    "order_quality",
    {
        "arrival_day": "date",
        "rows_in": "bigint",
        **dict.fromkeys(REJECTION_COUNTERS, "bigint"),
        "rows_out": "bigint",
        "reject_pct": "decimal(5,2)",
    },
)

LIVE_MONTHLY_MART = Table("live_perf_mensuelle", MONTHLY_MART.columns)

# The customers already counted in each row of the live monthly mart.
MONTHLY_CUSTOMERS = Table(
    "monthly_customers",
    {
        **{name: MONTHLY_MART.columns[name] for name in MONTH_COLUMNS},
        "id_client": "string",
    },
    hidden={"counted_in": "string", "periode": "int"},
    layout=Layout("periode", "annee * 100 + mois", sort_by=("id_client",)),
)

SUMMARY_TABLES = (DAILY_CITY_SALES, ORDER_QUALITY, LIVE_MONTHLY_MART)
SIDE_TABLES = (LATE_ORDERS, MONTHLY_CUSTOMERS)


class OrderSummary(ABC):
    """Base class for a ``table`` of additive measures grouped by ``keys``, fed by the order stream.

    The table is written last in each batch, so its commit marks the batch as complete.
    """

    table: Table
    keys: tuple[str, ...]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def start(
        self, inbox: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start streaming order files from ``inbox``, resuming from the last checkpoint."""
        df = read_feed_stream(self.warehouse.spark, feeds.ORDERS, inbox, max_files)
        return for_each_order_batch(
            self.warehouse, df, self.table.name, self.add_batch, interval
        )

    @staging()
    def add_batch(
        self, batch_df: DataFrame, seen_ids: DataFrame, batch_id: int
    ) -> None:
        """Add a micro-batch of raw orders to the stored totals. Idempotent per batch ID."""
        label = f"stream-{batch_id}"
        if self.warehouse.skips(self.table, label):
            return
        delta_df = self.increments(orders.validate_orders(batch_df, seen_ids), label)
        totals_df = (
            self.warehouse.read(self.table)
            .select(*delta_df.columns)
            .unionByName(delta_df)
            .groupBy(*self.keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in delta_df.columns
                    if name not in self.keys
                ]
            )
        )
        self.warehouse.replace(self.table, self.finish(totals_df), label)

    @abstractmethod
    def increments(self, validated_df: DataFrame, label: str) -> DataFrame:
        """Return a validated batch's deltas per key, appending to side tables under ``label``."""

    def finish(self, totals_df: DataFrame) -> DataFrame:
        """Add the metrics derived from the totals."""
        return totals_df


class MonthlyPerformance(OrderSummary):
    """Monthly mart with exact active customer counts. Past months are restated for late orders."""

    table = LIVE_MONTHLY_MART
    keys = MONTH_COLUMNS

    def increments(self, validated_df: DataFrame, label: str) -> DataFrame:
        keys = list(MONTHLY_CUSTOMERS.columns)
        sales_df = materialize(
            with_fact_columns(validated_df.filter("reason IS NULL"))
            .join(broadcast_if_small(get_calendar(self.warehouse)), "id_temps")
            .groupBy(*keys)
            .agg(
                count("*").alias("nb_commandes"),
                sum_money("montant_ligne").alias("chiffre_affaires"),
                total("a_retour").alias("nb_retours"),
            )
        )
        seen_customers = filter_by_keys(
            self._counted_before(sales_df, label), sales_df, *keys
        )
        new_customers = materialize(
            sales_df.select(*keys).join(seen_customers, keys, "left_anti")
        )
        self.warehouse.append(
            MONTHLY_CUSTOMERS, new_customers.withColumn("counted_in", lit(label)), label
        )
        return union_all(
            [
                sales_df.drop("id_client"),
                new_customers.selectExpr(*self.keys, "1 AS nb_clients_actifs"),
            ]
        )

    def _counted_before(self, sales_df: DataFrame, label: str) -> DataFrame:
        """Read customers counted by earlier batches, pruning partitions to this batch's months."""
        months = (
            sales_df.selectExpr(MONTHLY_CUSTOMERS.layout.partition_value)
            .distinct()
            .collect()
        )
        partition_filter = col("periode").isin([month for (month,) in months])
        stored_df = self.warehouse.read(MONTHLY_CUSTOMERS, hidden=True)
        return stored_df.filter(partition_filter & (col("counted_in") != label))

    def finish(self, totals_df: DataFrame) -> DataFrame:
        return finalize_mart(totals_df, self.table)


class DailyCitySales(OrderSummary):
    """Sales per day and city. Orders that exceed the allowed lateness are counted separately."""

    table = DAILY_CITY_SALES
    keys = ("id_temps", "id_region")

    def __init__(self, warehouse: Warehouse, gazetteer: Gazetteer) -> None:
        super().__init__(warehouse)
        self.gazetteer = gazetteer

    def increments(self, validated_df: DataFrame, label: str) -> DataFrame:
        accepted_df = with_fact_columns(validated_df.filter("reason IS NULL"))
        in_calendar_df = accepted_df.filter(is_in_warehouse_calendar(self.warehouse))
        with_region_df = self.gazetteer.locate(in_calendar_df, "ville_livraison")
        facts_df = materialize(
            with_region_df.select(*LATE_ORDERS.columns, "order_date")
        )
        # Orders with a null arrival timestamp are treated as on time.
        is_late = (
            datediff("received_at", "order_date") > DAYS_UNTIL_CLOSED
        ).eqNullSafe(True)
        self.warehouse.append(LATE_ORDERS, facts_df.filter(is_late), label)
        return facts_df.groupBy(*self.keys).agg(
            count_if(~is_late).alias("nb_commandes"),
            sum_money("montant_ligne", ~is_late).alias("chiffre_affaires"),
            total("a_retour", ~is_late).alias("nb_retours"),
            count_if(is_late).alias("late_orders"),
            sum_money("montant_ligne", is_late).alias("late_revenue"),
        )


class OrderQuality(OrderSummary):
    """Received and rejected row counts per arrival date and validation rule."""

    table = ORDER_QUALITY
    keys = ("arrival_day",)

    def increments(self, validated_df: DataFrame, label: str) -> DataFrame:
        reason = col("reason")
        return validated_df.groupBy(to_date("received_at").alias("arrival_day")).agg(
            count("*").alias("rows_in"),
            *[
                count_if(reason == rule).alias(name)
                for name, rule in REJECTION_COUNTERS.items()
            ],
            count_if(reason.isNull()).alias("rows_out"),
        )

    def finish(self, totals_df: DataFrame) -> DataFrame:
        rows_in = col("rows_in")
        return totals_df.withColumn(
            "reject_pct", percent(rows_in - col("rows_out"), rows_in)
        )
