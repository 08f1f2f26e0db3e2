"""Audit logging of job row counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("starsouk.audit")


def log_counts(label: str, counts: DataFrame) -> dict[str, int]:
    """Log ``(name, count)`` rows, one per rule or column, on one line and return them as a dict."""
    counts_by_name = dict(counts.collect())
    summary = ", ".join(f"{name}={count}" for name, count in counts_by_name.items())
    log.info("%s: %s", label, summary or "none")
    return counts_by_name
