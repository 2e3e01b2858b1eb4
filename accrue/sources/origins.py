"""Fingerprint the inputs of stored tables and models so later runs can detect stale outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from accrue.periods import RunCalendar
from accrue.sources.schemas import DAILY_METRICS


class StaleOutputError(RuntimeError):
    """The output directory contains results from another run that are unsafe to reuse."""


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint (row count and checksum). Collisions are unlikely."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    row_count, checksum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{row_count} rows, checksum {checksum}"


def compute_model_fingerprint(metrics: DataFrame, calendar: RunCalendar) -> str:
    """Return a fingerprint of the calendar and metrics used to train a run's models."""
    training_period = calendar.latest_settled(
        max(calendar.forecast_history_days, calendar.training_days)
    )
    training_df = metrics.filter(training_period.holds()).select(*DAILY_METRICS.columns)
    return f"{calendar} on {fingerprint(training_df)}"
