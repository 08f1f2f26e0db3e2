"""Locate and read the source feeds for a pipeline run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from starsouk.settings import DEFAULTS, Settings
from starsouk.sources import deliveries, extracts, feeds
from starsouk.sources.feeds import Feed, SourceError
from starsouk.storage.paths import join_path, path_exists

log = logging.getLogger(__name__)

# Extraction date for customers and products, unless the run overrides it.
DEFAULT_RUN_DATE = date(2026, 4, 30)

# Common alternative spellings of Moroccan cities, used when no variant feed is provided.
DEFAULT_CITY_VARIANTS = {
    "casablanca": ("casa", "casbla"),
    "tanger": ("tng", "tanja", "tnger"),
    "fès": ("fes", "fez"),
    "meknès": ("meknes",),
    "kénitra": ("kenitra",),
    "salé": ("sale",),
    "tétouan": ("tetouan",),
}

_READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "csv": extracts.read_csv,
    "json": extracts.read_json,
}


class Sources:
    """Reader for feeds in a base directory, named ``<feed>.parquet``, ``.csv`` or ``.json``.

    ``paths`` overrides locations by feed name. A location may be a file or a directory of part
    files; its extension determines the format. Delivered files may also be stored raw in a
    directory named ``<feed>``. Each feed is opened on first access and then reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        run_date: date = DEFAULT_RUN_DATE,
        paths: Mapping[str, str] | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.base = str(base)
        self.run_date = run_date
        self.settings = settings
        self._paths = dict(paths or {})
        self._opened: dict[Feed, DataFrame] = {}
        unknown_feeds = self._paths.keys() - {feed.name for feed in feeds.ALL_FEEDS}
        if unknown_feeds:
            raise SourceError(f"There are no feeds named {sorted(unknown_feeds)}")

    def unopened(self) -> Sources:
        """Return a copy with an empty feed cache, for jobs that delete their staged data."""
        return Sources(self.spark, self.base, self.run_date, self._paths, self.settings)

    def open(self, feed: Feed) -> DataFrame:
        """Read a feed, raising ``SourceError`` if its file or a required column is missing."""
        if feed not in self._opened:
            self._opened[feed] = feed.bind(self._read(feed))
        return self._opened[feed]

    def locate(self, feed: Feed) -> str | None:
        """Return a feed's path, or ``None`` if not found. An explicit path override must exist."""
        if feed.name in self._paths:
            path = str(self._paths[feed.name]).rstrip("/")
            if not path_exists(self.spark, path):
                raise SourceError(f"{feed.name} is not at {path}")
            return path
        candidates = [
            join_path(self.base, f"{feed.name}.{extension}") for extension in _READERS
        ]
        if feed in feeds.DELIVERIES:
            candidates.append(join_path(self.base, feed.name))
        return next(
            (path for path in candidates if path_exists(self.spark, path)), None
        )

    def fingerprint(self, *input_feeds: Feed) -> str:
        """Return a short hash of the run date, settings, and file paths, sizes and mtimes."""
        paths = [path for path in map(self.locate, input_feeds) if path]
        listing = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        listing_hash = listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        settings = "" if self.settings == DEFAULTS else self.settings
        return hashlib.sha256(
            f"{self.run_date} {listing_hash}{settings}".encode()
        ).hexdigest()[:12]

    def _read(self, feed: Feed) -> DataFrame:
        path = self.locate(feed)
        if path is None and feed is feeds.CITY_VARIANTS:
            log.warning(
                "%s has no %s; the short built-in list applies", self.base, feed.name
            )
            return _default_city_variants(self.spark)
        if path is None:
            raise SourceError(f"{self.base} has no {feed.name}")
        extension = path.rpartition(".")[2].lower()
        if feed in feeds.DELIVERIES and extension != "parquet":
            return deliveries.read_folder(self.spark, path)
        if extension not in _READERS:
            raise SourceError(f"{path} should end in one of {list(_READERS)}")
        return _READERS[extension](self.spark, path)


def _default_city_variants(spark: SparkSession) -> DataFrame:
    # Build from a literal so Spark can estimate the table's size.
    pairs = [
        [city, variant]
        for city, variants in DEFAULT_CITY_VARIANTS.items()
        for variant in variants
    ]
    exploded = spark.range(0, 1, numPartitions=1).select(posexplode(lit(pairs)))
    return exploded.selectExpr(
        "pos + 1 AS line_no", "col[0] AS base_ville", "col[1] AS variante"
    )
