"""Parquet tables with atomic writes, stored under a single root directory.

Each write goes to a new directory, ``<table>/write=<number>.<mode>.<label>``, and is committed once
Spark creates its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a failed job leaves the
table unchanged and a table can be rewritten from its own rows. The label identifies the load that
made the write, which makes retries idempotent. Concurrent writers to a table are not supported.

Each committed write gets a summary file with the maximum primary key so far and, for a rewrite, the
labels of the writes it supersedes. If a summary is missing, these are derived from earlier writes.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, lit, rank, spark_partition_id

from starsouk.operators.joins import broadcast_if_small
from starsouk.session import default_settings
from starsouk.storage.catalog import Namespace
from starsouk.storage.paths import (
    find_paths,
    join_path,
    qualify_path,
    read_text,
    write_text,
)
from starsouk.storage.scratch import DENSE_BLOCK_BYTES, DENSE_PARQUET, scratch_path
from starsouk.storage.table import Table, Write

log = logging.getLogger(__name__)

MAX_PENDING_UPSERTS = 16

# Skip the shuffle for scanned input if output files would average at least this many rows.
MIN_FILE_ROWS = 10_000

# Dense Parquet expands tenfold in memory, so tasks that sort or aggregate it need small splits.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(DENSE_BLOCK_BYTES)}

# Size Bloom filters adaptively; by default they take a megabyte even in a single-row file.
_BLOOM_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{column}": "10",
    "parquet.bloom.filter.enabled#{column}": "true",
    # High-cardinality dictionaries are slow to build, and the Bloom filter handles data skipping.
    "parquet.enable.dictionary#{column}": "false",
}

_SUMMARY_FILE = "_summary.json"
_LABEL_PATTERN = re.compile(r"[\w-]+", re.ASCII)
_WRITE_FOLDER_PATTERN = re.compile(
    rf"(.*/write=(\d+)\.([a-z]+)\.({_LABEL_PATTERN.pattern}))(?:/_SUCCESS)?"
)


def _writes_since_last(writes: list[Write], *modes: str) -> list[Write]:
    start = max((i for i, write in enumerate(writes) if write.mode in modes), default=0)
    return writes[start:]


class Warehouse:
    """The tables stored under ``root``. A table that was never written reads as empty.

    Writes are repartitioned and sorted by the table's layout, if it has one. Pass ``scanned=True``
    for rows that are read directly from files and are therefore cheap to count first; these are
    only shuffled when needed to avoid small files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = qualify_path(spark, str(root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def folder(self, table: Table) -> str:
        """Return the table's base directory."""
        return join_path(self.root, table.name)

    def expose(self, name: str, tables: Iterable[Table]) -> None:
        """Register tables in a catalog namespace if needed and publish their current data.

        The registration is persisted, so later writes are published automatically.
        """
        for table in tables:
            self._namespace(name).show(table, self.live_writes(table))

    def exists(self, table: Table) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._writes(table))

    def require(self, *tables: Table) -> None:
        """Raise ``FileNotFoundError`` if any of the tables has not been loaded."""
        missing = [table.name for table in tables if not self.exists(table)]
        if missing:
            raise FileNotFoundError(f"{self.root} holds no {', '.join(missing)}")

    def labels(self, table: Table) -> list[str]:
        """Return the labels of the table's last ``replace`` and all writes committed since."""
        retained = self._needed_writes(table)
        superseded_labels = (
            self._summary(retained[0]).get("absorbed", []) if retained else []
        )
        return [*superseded_labels, *(write.label for write in retained)]

    def skips(self, table: Table, label: str) -> bool:
        """Return whether ``label`` is already committed. If so, warn and republish the table."""
        if label not in self.labels(table):
            return False
        log.warning("%s is already in %s and is skipped", label, table.name)
        # The previous attempt may have failed between committing and publishing.
        self._publish(table)
        return True

    def live_writes(self, table: Table, without: str = "") -> list[Write]:
        """Return the current snapshot's writes, ignoring labels that match the ``without`` glob."""
        writes = [
            write
            for write in self._writes(table)
            if not fnmatchcase(write.label, without)
        ]
        return _writes_since_last(writes, "replace", "rewrite")

    def obsolete_writes(self, table: Table) -> list[Write]:
        """Return superseded and failed writes, which can be deleted once no reader uses them."""
        retained = self._needed_writes(table)
        latest = retained[-1].number if retained else 0
        in_use = {write.name for write in retained}
        in_use.update(
            *(namespace.partitions(table) for namespace in self._namespaces(table))
        )
        all_writes = self._writes(table, complete=False)
        return [
            write
            for write in all_writes
            if write.number < latest and write.name not in in_use
        ]

    def read(
        self, table: Table, *, hidden: bool = False, without: str = ""
    ) -> DataFrame:
        """Read the table. A retried load can use ``without`` to exclude its own writes."""
        writes = self.live_writes(table, without)
        rows = self._scan(table, [write for write in writes if write.mode != "upsert"])
        upserts = [write for write in writes if write.mode == "upsert"]
        if upserts:
            rows = _apply_upserts(rows, self._scan(table, upserts), table.merge_key)
        return rows.selectExpr(*(table.stored_types if hidden else table.columns))

    def highest_key(self, table: Table) -> int:
        """Return the maximum primary key written since the table was last replaced, or 0."""
        writes = self._needed_writes(table)
        if not writes or not table.primary_key:
            return 0
        if summary := self._summary(writes[-1]):
            return summary["highest_key"]
        return self._scan(table, writes).agg(F.max(table.primary_key)).first()[0] or 0

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        label: str = "full",
        *,
        scanned: bool = False,
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(table, rows, "replace", label, scanned)

    def append(
        self, table: Table, rows: DataFrame, label: str, *, scanned: bool = False
    ) -> None:
        """Append rows, unless a write with this label is already committed."""
        if table.merge_key:
            raise ValueError(f"{table.name} is keyed by {table.merge_key}; use upsert")
        if not self.skips(table, label):
            self._write(table, rows, "append", label, scanned)

    def upsert(self, table: Table, rows: DataFrame, label: str) -> None:
        """Upsert rows, replacing all existing rows with the same merge key. Idempotent per label.

        Only the incoming rows are written (merge-on-read). The table is compacted once
        ``MAX_PENDING_UPSERTS`` upserts have accumulated.
        """
        if not table.merge_key:
            raise ValueError(f"{table.name} has no merge key")
        if self.skips(table, label):
            return
        if len(self.live_writes(table)) > MAX_PENDING_UPSERTS:
            self.compact(table)
        self._write(table, rows, "upsert", label)

    def rewrite(
        self, table: Table, rows: DataFrame, label: str, *, scanned: bool = False
    ) -> None:
        """Like :meth:`replace`, for rows derived from the table. Earlier labels stay committed."""
        self._write(table, rows, "rewrite", label, scanned)

    def compact(self, table: Table) -> None:
        """Compact the table's live writes into a single write without changing its data."""
        if len(self.live_writes(table)) > 1:
            self.rewrite(table, self.read(table, hidden=True), "compacted")

    def save(self, table: Table, rows: DataFrame, path: str) -> None:
        """Write rows that already match the table's schema and layout to a new directory."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if table.layout:
            writer = writer.partitionBy(table.layout.partition_column).options(
                **DENSE_PARQUET
            )
            for column in table.layout.bloom_filters:
                for option, value in _BLOOM_OPTIONS.items():
                    writer = writer.option(option.format(column=column), value)
        writer.parquet(path)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        label: str,
        scanned: bool = False,
    ) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label takes letters, digits, '_' and '-' only, not {label!r}"
            )
        rows = table.conform(rows)
        all_writes = self._writes(table, complete=False)
        number = all_writes[-1].number + 1 if all_writes else 1
        path = join_path(self.folder(table), f"write={number:09d}.{mode}.{label}")
        summary = {
            "highest_key": 0 if mode == "replace" else self.highest_key(table),
            "absorbed": self.labels(table) if mode == "rewrite" else [],
        }
        with default_settings(self.spark, SMALL_SPLIT_SETTINGS if scanned else {}):
            self.save(table, _apply_layout(table, rows, scanned), path)
        self._summarize(table, Write(number, mode, label, path), summary)
        self._publish(table)

    def _summarize(self, table: Table, write: Write, summary: dict) -> None:
        max_key_expr = F.max(table.primary_key) if table.primary_key else lit(0)
        count, max_pk = (
            self._scan(table, [write]).agg(F.count("*"), max_key_expr).first()
        )
        summary = {
            **summary,
            "rows": count,
            "highest_key": max(summary["highest_key"], max_pk or 0),
        }
        write_text(
            self.spark, join_path(write.path, _SUMMARY_FILE), json.dumps(summary)
        )
        log.info(
            "Stored %d rows in %s (%s, %s)", count, table.name, write.mode, write.label
        )

    def _summary(self, write: Write) -> dict:
        return json.loads(
            read_text(self.spark, join_path(write.path, _SUMMARY_FILE)) or "{}"
        )

    def _needed_writes(self, table: Table) -> list[Write]:
        """Return the writes starting from the last replace or rewrite with a summary file."""
        writes = _writes_since_last(self._writes(table), "replace")
        for i in reversed(range(len(writes))):
            if writes[i].mode == "rewrite" and self._summary(writes[i]):
                return writes[i:]
        return writes

    def _namespace(self, name: str) -> Namespace:
        return Namespace(self.spark, name, join_path(self.root, "catalog", name))

    def _namespaces(self, table: Table) -> list[Namespace]:
        paths = find_paths(self.spark, self.root, f"catalog/*/{table.name}")
        return [self._namespace(path.split("/")[-2]) for path in paths]

    def _publish(self, table: Table) -> None:
        for namespace in self._namespaces(table):
            namespace.show(table, self.live_writes(table))

    def _writes(self, table: Table, complete: bool = True) -> list[Write]:
        pattern = "write=*/_SUCCESS" if complete else "write=*"
        paths = find_paths(self.spark, self.folder(table), pattern)
        matches = filter(None, map(_WRITE_FOLDER_PATTERN.fullmatch, paths))
        return sorted(
            Write(int(match[2]), match[3], match[4], match[1]) for match in matches
        )

    def _scan(self, table: Table, writes: list[Write]) -> DataFrame:
        types = {**table.stored_types, "write": "string"}
        if not writes:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return (
            self.spark.read.schema(
                ", ".join(f"{name} {dtype}" for name, dtype in types.items())
            )
            .option("basePath", self.folder(table))
            .parquet(*[write.path for write in writes])
        )


def _meets_min_file_rows(rows: DataFrame, partition_col: str) -> bool:
    row_counts = (
        rows.select(partition_col).groupBy(spark_partition_id(), partition_col).count()
    )
    return (row_counts.agg(avg("count")).first()[0] or 0) >= MIN_FILE_ROWS


def _apply_layout(table: Table, rows: DataFrame, scanned: bool) -> DataFrame:
    if not table.layout:
        return rows
    sort_cols = (table.layout.partition_column, *table.layout.sort_by)
    if not (scanned and _meets_min_file_rows(rows, table.layout.partition_column)):
        # Including the primary key splits skewed values across ranges, keeping tasks balanced.
        rows = rows.repartitionByRange(*filter(None, (*sort_cols, table.primary_key)))
    return rows.sortWithinPartitions(*sort_cols)


def _apply_upserts(base_df: DataFrame, upserts_df: DataFrame, key: str) -> DataFrame:
    recency_rank = rank().over(Window.partitionBy(key).orderBy(desc("write")))
    latest_df = (
        upserts_df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
    )
    upserted_keys = broadcast_if_small(upserts_df.select(key).distinct(), upserts_df)
    return base_df.join(upserted_keys, key, "left_anti").unionByName(latest_df)
