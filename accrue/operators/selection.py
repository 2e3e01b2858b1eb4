"""Filter and deduplicate the daily metrics into the datasets that jobs consume.

Sources may contain duplicate rows. Each selection filters first, then deduplicates by
publisher-day. Spark drops duplicates within each task before the shuffle, so heavily duplicated
keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from accrue.functions.measures import (
    audience_share_of_buckets,
    retained_revenue,
    unit_rate,
)
from accrue.operators.series import distinct_by_series, deduplicate_daily
from accrue.periods import ALL_DAYS, Period, RunCalendar
from accrue.sources.schemas import (
    AGE_COLUMNS,
    MATURE_AGE_COLUMNS,
    PUBLISHER,
    PUBLISHER_DAY_KEY,
)

REVENUE_COLUMN = "post_snap_revenue_cad"
AUDIENCE_COLUMNS = [
    "topsnap_views",
    "demo_age_25_to_34",
    "total_time_viewed",
    "mature_audience",
]
FEATURE_ROW_COLUMNS = [
    "date",
    PUBLISHER,
    "topsnap_views",
    "demo_age_25_to_34",
    REVENUE_COLUMN,
    "total_time_viewed",
    "mature_audience",
    "tvv",
]


def all_positive(first_col: str, *other_cols: str) -> Column:
    """Check that all the columns are greater than 0. Nulls do not count as positive."""
    return (
        (col(first_col) > 0) & all_positive(*other_cols)
        if other_cols
        else col(first_col) > 0
    )


def has_audience() -> Column:
    """Check whether a day has usable audience metrics."""
    return all_positive("topsnap_views", "demo_age_25_to_34")


def is_paid() -> Column:
    """Check whether a day has positive views and revenue, and therefore a meaningful TVV."""
    return all_positive("topsnap_views", "revenue_cad")


def is_unpaid() -> Column:
    """Check whether a day has views but zero or negative revenue. Null revenue does not match."""
    return all_positive("topsnap_views") & (col("revenue_cad") <= 0)


def lacks_revenue() -> Column:
    """Check whether a day's revenue is null, zero or negative. The result is never null."""
    return coalesce("revenue_cad", lit(0.0)) <= 0


def with_measures(metrics_df: DataFrame) -> DataFrame:
    """Add retained revenue, ``tvv`` and ``mature_audience`` (the share of viewers aged 25+)."""
    revenue = retained_revenue(col("revenue_cad"))
    return metrics_df.withColumns(
        {
            REVENUE_COLUMN: revenue,
            "tvv": unit_rate(revenue, col("topsnap_views")),
            "mature_audience": audience_share_of_buckets(
                MATURE_AGE_COLUMNS, AGE_COLUMNS
            ),
        }
    )


def select_publisher_days(
    metrics_df: DataFrame,
    period: Period = ALL_DAYS,
    condition: Column | None = None,
    series_columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Return one row per publisher-day in ``period`` matching ``condition``, with derived measures.

    If ``series_columns`` is given, the result contains only those columns and the keys, and is
    partitioned by publisher. Downstream windows and lookups by publisher can then reuse the
    deduplication shuffle.
    """
    predicate = period.holds() if condition is None else period.holds() & condition
    daily_df = with_measures(metrics_df.filter(predicate))
    if series_columns:
        return deduplicate_daily(daily_df.select(*PUBLISHER_DAY_KEY, *series_columns))
    return daily_df.dropDuplicates(PUBLISHER_DAY_KEY)


def select_tvv_points(metrics_df: DataFrame, period: Period) -> DataFrame:
    """Return the TVV of each paid day, used as training data for forecasters.

    Spark optimizes away this ``distinct`` and its shuffle under duplicate-insensitive aggregates.
    """
    paid_df = with_measures(metrics_df.filter(period.holds() & is_paid()))
    return paid_df.select(*PUBLISHER_DAY_KEY, "tvv").distinct()


def select_tvv_series(metrics_df: DataFrame, period: Period) -> DataFrame:
    """Return the TVV points partitioned by publisher for downstream window functions."""
    return distinct_by_series(select_tvv_points(metrics_df, period))


def select_tvv_actuals(metrics_df: DataFrame, period: Period) -> DataFrame:
    """Return ``actual_tvv`` for forecast evaluation wherever defined, even if zero or negative."""
    daily_df = select_publisher_days(metrics_df, period, col("revenue_cad").isNotNull())
    return daily_df.select(*PUBLISHER_DAY_KEY, col("tvv").alias("actual_tvv"))


def select_usable_days(metrics_df: DataFrame, period: Period) -> DataFrame:
    """Return all columns for days with usable audience metrics and positive revenue."""
    return select_publisher_days(
        metrics_df, period, has_audience() & all_positive("revenue_cad")
    )


def select_feature_rows(metrics_df: DataFrame, period: Period) -> DataFrame:
    """Return the label and seven features of each usable day, used to train regressors."""
    return select_usable_days(metrics_df, period).select(*FEATURE_ROW_COLUMNS)


def recent_mean_audience(
    metrics_df: DataFrame, calendar: RunCalendar, lookback_days: int = 7
) -> DataFrame:
    """Return each publisher's mean audience over the latest settled days, to impute missing days.

    Missing and unusable days count as 0, so an inactive publisher is not credited with an audience.
    """
    means = [
        (F.sum(name) / lookback_days).alias(name)
        for name in AUDIENCE_COLUMNS
        if name != "mature_audience"
    ]
    recent_df = select_publisher_days(
        metrics_df, calendar.latest_settled(lookback_days), has_audience()
    )
    return recent_df.groupBy(PUBLISHER).agg(*means)
