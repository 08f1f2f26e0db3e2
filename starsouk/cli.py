"""The command line: one subcommand per job. A job that fails exits with status 1."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import SparkSession

from starsouk import schema
from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.spellings import city_suggestions_from_sources
from starsouk.plans import (
    build,
    cities,
    customers,
    export,
    marts,
    orders,
    products,
    update,
)
from starsouk.registry import discover_queries
from starsouk.session import build_session
from starsouk.settings import DEFAULTS, Calendar, Settings
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from starsouk.storage.database import CONNECTIONS, Database
from starsouk.storage.scratch import staging
from starsouk.storage.warehouse import Warehouse
from starsouk.streaming import summaries, tables

log = logging.getLogger("starsouk")

_ALL_TABLES = (
    *build.BUILT_TABLES,
    *schema.SIDE_TABLES,
    *summaries.SUMMARY_TABLES,
    *summaries.SIDE_TABLES,
    export.UNEXPORTED_ROWS,
)


class Run:
    """One invocation: its arguments and, once needed, the session and locations they name."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.args.master)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def sources(self) -> Sources:
        args = self.args
        return Sources(
            self.spark, args.sources, args.run_date, dict(args.source), self.settings
        )

    @cached_property
    def calendar(self) -> Calendar:
        if "calendar" not in self.args:
            return DEFAULTS.calendar
        return Calendar(
            *self.args.calendar, (*self.args.ramadan, *self.args.add_ramadan)
        )

    @cached_property
    def settings(self) -> Settings:
        formats = map(tuple, (self.args.customer_dates, self.args.product_dates))
        return Settings(*formats, self.calendar)

    @cached_property
    def gazetteer(self) -> Gazetteer:
        return Gazetteer.of(self.sources)


def _build(run: Run) -> None:
    """Build the star schema and the marts, or finish a build that broke off."""
    build.build_warehouse(run.warehouse, run.sources, run.args.namespace)
    build.build_report(run.warehouse, run.sources).show(truncate=False)


def _update(run: Run) -> None:
    """Take in customer_updates, catalog_files and order_files, then refresh the marts."""
    delivered = (feeds.CUSTOMER_UPDATES, feeds.CATALOG_FILES, feeds.ORDER_FILES)
    offered = map(run.sources.open, delivered)
    update.update_warehouse(
        run.warehouse, *offered, run.gazetteer, run.args.load_no, run.settings
    )


def _revise_calendar(run: Run) -> None:
    """Replace the date dimension and refresh the marts."""
    build.revise_calendar(run.warehouse, run.calendar)


def _backfill_cities(run: Run) -> None:
    """Correct stored cities whose spelling is nearest to exactly one standard name."""
    repaired = cities.backfill_cities(
        run.warehouse, city_suggestions_from_sources(run.sources)
    )
    repaired.orderBy("orders_repaired", ascending=False).show(truncate=False)


def _append_orders(run: Run) -> None:
    """Append the orders of raw_orders whose ids are new."""
    raw = run.sources.open(feeds.ORDERS)
    orders.append_orders(run.warehouse, raw, run.gazetteer, run.args.load_no)


def _append_order_files(run: Run) -> None:
    """Validate the CSV files of order_files and append their new orders."""
    files = run.sources.open(feeds.ORDER_FILES)
    orders.append_order_files(run.warehouse, files, run.gazetteer, run.args.load_no)


def _merge_customers(run: Run) -> None:
    """Merge customer_updates into the customer history."""
    customers.merge_customer_updates(
        run.warehouse,
        run.sources.open(feeds.CUSTOMER_UPDATES),
        run.gazetteer,
        customers.get_extract_date(run.warehouse),
        f"load-{run.args.load_no}",
        run.settings,
    )


def _upsert_catalog(run: Run) -> None:
    """Upsert the JSON documents of catalog_files into the product dimension."""
    files = run.sources.open(feeds.CATALOG_FILES)
    products.upsert_catalog(
        run.warehouse, files, f"load-{run.args.load_no}", run.settings
    )


def _replace_products(run: Run) -> None:
    """Replace the product dimension by raw_products and refresh the category mart."""
    products.load_products(run.warehouse, run.sources)
    marts.refresh_marts(run.warehouse, [schema.CATEGORY_MART])


def _rekey_orders(run: Run) -> None:
    """Move the orders of accounts that were removed as duplicates to the survivors."""
    orders.rekey_orders(run.warehouse, run.sources)


def _refresh_marts(run: Run) -> None:
    """Recompute the marts from the stored star."""
    run.warehouse.require(schema.FACT_ORDERS)
    marts.refresh_marts(run.warehouse)


def _publish(run: Run) -> None:
    """Show the warehouse's tables in a catalog namespace, now and after every later load."""
    run.warehouse.expose(run.args.namespace, build.BUILT_TABLES)


def _export(run: Run) -> None:
    """Copy the star schema into a JDBC database."""
    args = run.args
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(run.spark, args.url, args.schema, properties, args.connections)
    export.export_star(run.warehouse, database, args.replace)
    export.export_totals(run.warehouse, database).show(truncate=False)


def _compact(run: Run) -> None:
    """Merge the files of each table's incremental loads into one write."""
    for table in _ALL_TABLES:
        run.warehouse.compact(table)


def _obsolete(run: Run) -> None:
    """List the folders of superseded and failed writes, which may be deleted."""
    for table in _ALL_TABLES:
        for write in run.warehouse.obsolete_writes(table):
            print(write.path)


_STREAMS = {
    "orders": lambda run, **at: tables.ingest_orders(
        run.warehouse, gazetteer=run.gazetteer, **at
    ),
    "customers": lambda run, **at: tables.ingest_customer_updates(
        run.warehouse,
        gazetteer=run.gazetteer,
        run_date=customers.get_extract_date(run.warehouse),
        settings=run.settings,
        **at,
    ),
    "catalog": lambda run, **at: tables.ingest_catalog(
        run.warehouse, settings=run.settings, **at
    ),
    "monthly": lambda run, **at: summaries.MonthlyPerformance(run.warehouse).start(
        **at
    ),
    "daily": lambda run, **at: summaries.DailyCitySales(
        run.warehouse, run.gazetteer
    ).start(**at),
    "quality": lambda run, **at: summaries.OrderQuality(run.warehouse).start(**at),
}


def _stream(run: Run) -> None:
    """Follow a folder of arriving Parquet files with a streaming job."""
    args, start = run.args, _STREAMS[run.args.job]
    query = start(
        run, inbox=args.inbox, interval=args.interval, max_files=args.max_files
    )
    query.awaitTermination()


def _query(run: Run) -> None:
    """Run a named query and show its first rows, or write them all as Parquet."""
    result = discover_queries()[run.args.name](run.spark, run.args.data)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show(truncate=False)


def _list(run: Run) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {query.__doc__}")


def _feed_and_path(text: str) -> tuple[str, str]:
    feed, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected FEED=PATH")
    return feed, path


def _period(text: str) -> tuple[date, date]:
    first, _, last = text.partition(":")
    return date.fromisoformat(first), date.fromisoformat(last)


def _calendar_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    usual = DEFAULTS.calendar
    add = partial(options.add_argument, type=_period, metavar="FIRST:LAST")
    add(
        "--calendar",
        default=(usual.start, usual.end),
        help="the days of the date dimension",
    )
    add("--ramadan", nargs="*", default=usual.ramadan, help="all the periods to flag")
    add(
        "--add-ramadan",
        nargs="+",
        default=(),
        help="periods to flag besides the usual ones",
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    job = argparse.ArgumentParser(add_help=False, parents=[target])
    job.add_argument("--sources", default=".", help="folder of the feeds")
    job.add_argument(
        "--source",
        type=_feed_and_path,
        action="append",
        default=[],
        metavar="FEED=PATH",
        help="a feed that lies elsewhere or under another name",
    )
    job.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    add_formats = partial(
        job.add_argument, nargs="+", metavar="FORMAT", help="such as d/M/yyyy"
    )
    add_formats("--customer-dates", default=DEFAULTS.customer_dates)
    add_formats("--product-dates", default=DEFAULTS.product_dates)
    load = argparse.ArgumentParser(add_help=False, parents=[job])
    load.add_argument(
        "--load-no", type=int, required=True, help="a finished number is skipped"
    )

    parser = argparse.ArgumentParser(prog="starsouk", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Run], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    building = command(_build, job, _calendar_options())
    building.add_argument("--namespace", help="also declare the tables for SQL")
    for action in (
        _update,
        _append_orders,
        _append_order_files,
        _merge_customers,
        _upsert_catalog,
    ):
        command(action, load)
    command(_replace_products, job)
    command(_rekey_orders, job)
    command(_backfill_cities, job)
    command(_revise_calendar, target, _calendar_options())
    command(_refresh_marts, target)
    command(_publish, target).add_argument("--namespace", required=True)
    command(_compact, target)
    command(_obsolete, target)

    exporting = command(_export, target)
    exporting.add_argument("--url", required=True, help="JDBC URL")
    exporting.add_argument("--schema", default="dwh")
    exporting.add_argument(
        "--properties", type=Path, help="JSON file with user, password etc."
    )
    exporting.add_argument(
        "--connections", type=int, default=CONNECTIONS, help="at most, at once"
    )
    exporting.add_argument(
        "--replace", action="store_true", help="drop rows loaded earlier"
    )

    streaming = command(_stream, job)
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument("--inbox", required=True)
    streaming.add_argument(
        "--interval", help='such as "5 minutes"; without, stop when caught up'
    )
    streaming.add_argument(
        "--max-files", type=int, help="per batch, to work off a backlog in parts"
    )

    querying = command(_query)
    querying.add_argument("name", choices=discover_queries(), metavar="NAME")
    querying.add_argument(
        "--data", required=True, help="folder of feeds, or a built warehouse"
    )
    querying.add_argument("--output", help="new folder for the result")
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        with staging():
            args.action(Run(args))
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
