"""Streaming alerts for overdue revenue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, struct, when

from accrue.operators.selection import all_positive
from accrue.operators.upserts import UpsertTable
from accrue.operators.versions import VERSION_COLUMNS, filter_valid_keys
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import METRIC_UPDATES, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_stream
from accrue.sources.warehouse import Warehouse
from accrue.streaming.feeds import run_foreach_batch

ALERTS_TABLE = "overdue_alerts"
PAYMENTS_TABLE = "first_payments"


def stream_overdue_revenue(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain an alert for each publisher-day with views but no revenue reported within the lag.

    An alert is ``open`` until revenue arrives and ``closed`` afterwards. It is retracted if a late
    update shows that revenue was reported on time. Deadlines are evaluated in event time (the
    latest ``reported_at``), so a stalled feed raises no alerts and a replay raises the same ones.
    """
    warehouse = Warehouse(spark, output_dir)
    stream_df = filter_valid_keys(
        read_stream(spark, source_dir, METRIC_UPDATES), PUBLISHER_DAY_KEY
    )
    payments_table, alerts_table = (
        UpsertTable(warehouse, name, _aggregate_reports)
        for name in (PAYMENTS_TABLE, ALERTS_TABLE)
    )

    def update_alerts(batch_df: DataFrame) -> None:
        affected_dates = payments_table.add(batch_df)
        latest_dirs = [
            dirs[-1]
            for dirs in warehouse.parts(PAYMENTS_TABLE, affected_dates).values()
        ]
        changes_df = warehouse.read_parts(PAYMENTS_TABLE, latest_dirs)
        previous_cutoff = date.fromisoformat(
            warehouse.properties(ALERTS_TABLE).get("due_through", str(date.min))
        )
        max_event_date = changes_df.agg(F.max("last_reported")).first()[0]
        cutoff = (
            max(previous_cutoff, max_event_date - timedelta(calendar.lag_days + 1))
            if max_event_date
            else previous_cutoff
        )
        # Evaluate a whole partition when its deadline passes, and only its changed keys afterwards.
        newly_due_dates = [
            day
            for day in warehouse.days(PAYMENTS_TABLE)
            if previous_cutoff < day <= cutoff
        ]
        new_alerts_df = payments_table.read(newly_due_dates).filter(
            _is_overdue(calendar)
        )
        already_due_df = payments_table.read(
            [day for day in affected_dates if day <= previous_cutoff]
        )
        revised_df = already_due_df.join(changes_df, PUBLISHER_DAY_KEY, "left_semi")
        alerts_table.add(
            new_alerts_df.unionByName(revised_df), {"due_through": str(cutoff)}
        )

    reports = stream_df.filter(calendar.upcoming.holds()).select(
        *PUBLISHER_DAY_KEY,
        all_positive("topsnap_views").alias("has_views"),
        when(all_positive("revenue_cad"), struct(*VERSION_COLUMNS)).alias("first_paid"),
        col("reported_at").cast("date").alias("last_reported"),
    )
    run_foreach_batch(reports, warehouse, ALERTS_TABLE, update_alerts, trigger_interval)
    return read_alerts(warehouse, calendar)


def read_alerts(
    warehouse: Warehouse, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Read the alerts that have not been retracted. Safe to call while the stream is running."""
    alerts_df = UpsertTable(warehouse, ALERTS_TABLE, _aggregate_reports).read()
    return alerts_df.filter(_is_overdue(calendar)).select(
        *PUBLISHER_DAY_KEY,
        when(_payment_lag_days().isNull(), "open").otherwise("closed").alias("status"),
        col("first_paid.update_id").alias("closing_update_id"),
        _payment_lag_days().alias("lag_days"),
    )


def _aggregate_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*PUBLISHER_DAY_KEY).agg(
        bool_or("has_views").alias("has_views"),
        F.min("first_paid").alias("first_paid"),
        F.max("last_reported").alias("last_reported"),
    )


def _payment_lag_days() -> Column:
    return datediff(col("first_paid.reported_at").cast("date"), "date")


def _is_overdue(calendar: RunCalendar) -> Column:
    return col("has_views") & (
        _payment_lag_days().isNull() | (_payment_lag_days() > calendar.lag_days)
    )
