"""Logging helpers for job summaries and warnings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("tipsight")


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return a summary. Its row count must not grow with the input data."""
    rows = summary.collect()
    for row in rows:
        log.info("%s: %s", title, format_row(row))
    return rows


def warn_about_findings(title: str, findings: DataFrame) -> int:
    """Log the count and details of any flagged series or models as warnings; return the count."""
    total = findings.count()
    if total:
        log.warning("%s: %d", title, total)
        for row in findings.toLocalIterator():
            log.warning("%s: %s", title, format_row(row))
    return total


def warn_about_stored_rows(title: str, row_count: int, location: str) -> None:
    """Log a warning with the count and storage location of rows that may be too many to log."""
    if row_count:
        log.warning("%s: %d (all are in %s)", title, row_count, location)


def format_row(row: Row) -> str:
    """Format a row as comma-separated `name=value` pairs."""
    return ", ".join(f"{name}={value}" for name, value in row.asDict().items())
