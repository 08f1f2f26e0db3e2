"""File ingestion: validate incoming files, quarantine rejected ones and return parsed records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsouk.schema import REFUSED_FILES
from starsouk.sources import deliveries
from starsouk.storage.scratch import materialize
from starsouk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_PARSERS = {
    "orders": deliveries.parse_csv_files,
    "products": deliveries.parse_json_files,
}


def ingest_files(
    warehouse: Warehouse, source_name: str, files: DataFrame, label: str
) -> DataFrame:
    """Parse ``orders`` or ``products`` files once and return them with their validation results.

    Each rejected file is quarantined in ``refused_files`` with its content and logged as an
    error. Rejections do not block other files or fail the job.
    """
    parsed = _PARSERS[source_name](files).withColumn("source_name", lit(source_name))
    parsed = materialize(parsed)
    rejected = deliveries.refused_files(parsed)
    if not rejected.isEmpty():
        warehouse.append(REFUSED_FILES, rejected, f"{source_name}-{label}")
        for file_id, path, reason in rejected.select(
            "file_id", "path", "verdict"
        ).toLocalIterator():
            log.error("Refused %s file %s: %s", source_name, path or file_id, reason)
        log.warning("The refused files are kept in %s", warehouse.folder(REFUSED_FILES))
    return parsed
