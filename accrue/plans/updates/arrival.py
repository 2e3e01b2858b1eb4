"""Analyses of late-arriving revenue: settlement lag, completeness and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    median,
    sequence,
    try_divide,
    when,
)

from accrue.functions.literals import date_in
from accrue.functions.measures import retained_revenue
from accrue.functions.statistics import total
from accrue.operators.ordering import with_previous
from accrue.operators.selection import all_positive
from accrue.operators.versions import (
    VERSION_COLUMNS,
    collect_distinct_dates,
    extract_to_versions,
    filter_valid_keys,
    build_state_history,
    update_versions,
)
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import METRIC_UPDATES, PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics, read_table


def settlement_lag_profile(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each publisher's settlement lag in days with the configured lag and grace period.

    A day settles when positive revenue is first received, even if it is withdrawn later. If many
    days exceed the configured lag, consider increasing ``lag_days``.
    """
    first_paid_at = F.min(when(all_positive("revenue_cad"), col("received_at")))
    lag = col("lag")
    return (
        _filter_since_feed_start(
            read_table(spark, source_dir, METRIC_UPDATES), calendar
        )
        .groupBy(*PUBLISHER_DAY_KEY)
        .agg(datediff(first_paid_at.cast("date"), "date").alias("lag"))
        .groupBy(PUBLISHER)
        .agg(
            count("*").alias("days"),
            count(lag).alias("settled_days"),
            *[
                count_if(lag > days).alias(f"over_{days}_days")
                for days in sorted({calendar.lag_days, calendar.grace_days})
            ],
            median(lag).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def revenue_completion_curve(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    max_age_days: int = 14,
) -> DataFrame:
    """Compute the share of each date's final revenue that was known as of each following morning.

    This shows how long a daily total remains unreliable. Restatements can make ``completion``
    decrease or exceed 1.
    """
    updates = _filter_since_feed_start(
        read_table(spark, source_dir, METRIC_UPDATES), calendar
    )
    # Snapshot index 0 is the morning after the date, when ``age_days`` is 1.
    first_seen = datediff(col("received_at").cast("date"), "date")
    # Extend each day's first state back to index 0 to cover snapshots before any data arrived.
    start_index = when(isnull("previous"), 0).otherwise(col("since"))
    known_revenue = when(col("age_days") > col("since"), col("revenue_cad"))
    return (
        build_state_history(updates, ["revenue_cad"], first_seen, max_age_days)
        .filter(start_index < col("until"))
        .withColumn("age_days", explode(sequence(start_index + 1, "until")))
        .groupBy("date", "age_days")
        .agg(
            count_if(known_revenue > 0).alias("paid_publishers"),
            total(retained_revenue(known_revenue)).alias("known_revenue_cad"),
            total(retained_revenue(col("final.revenue_cad"))).alias(
                "final_revenue_cad"
            ),
        )
        .withColumn("completion", try_divide("known_revenue_cad", "final_revenue_cad"))
    )


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each change to a positive gross revenue as ``raised``, ``lowered`` or ``withdrawn``.

    These updates restate figures that report consumers may already have used. Versions are ordered
    by reported time, starting from the extract, regardless of arrival order.
    """
    updates = update_versions(
        read_table(spark, source_dir, METRIC_UPDATES), PUBLISHER_DAY_KEY
    )
    metrics = read_metrics(spark, source_dir).filter(
        date_in(collect_distinct_dates(updates))
    )
    old_revenue = col("old_revenue_cad")
    new_revenue = col("revenue_cad")
    change_type = (
        when(new_revenue > old_revenue, "raised")
        .when(new_revenue > 0, "lowered")
        .otherwise("withdrawn")
    )
    return (
        extract_to_versions(metrics)
        .unionByName(updates)
        .select(*PUBLISHER_DAY_KEY, *VERSION_COLUMNS, "revenue_cad")
        .transform(
            with_previous,
            PUBLISHER_DAY_KEY,
            VERSION_COLUMNS,
            "revenue_cad",
            "old_revenue_cad",
        )
        .filter((old_revenue > 0) & ~new_revenue.eqNullSafe(old_revenue))
        .select(
            "update_id",
            *PUBLISHER_DAY_KEY,
            old_revenue,
            new_revenue.alias("new_revenue_cad"),
            change_type.alias("kind"),
        )
    )


def _filter_since_feed_start(updates: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Keep valid updates for dates since the feed began, as earlier dates may have settled before it."""
    return filter_valid_keys(updates, PUBLISHER_DAY_KEY).filter(
        calendar.upcoming.holds()
    )
