"""Jobs that expose each TVV preprocessing step as a table for inspection.

A *point* is the TVV of a day with positive views and revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, when

from accrue.functions.measures import guarded_unit_rate
from accrue.operators.arima import DEFAULT_FORECAST_OPTIONS, prepare_series
from accrue.operators.selection import REVENUE_COLUMN, select_tvv_series, with_measures
from accrue.operators.series import (
    TVV_SERIES,
    adjust_steps,
    distinct_by_series,
    cap_history,
    clean_spikes,
    fill_missing_dates,
    interpolate_gaps,
    seasonal_adjust,
    smooth_trend,
)
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics


def tvv_daily_grid(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Label each calendar day in a model's history as ``point``, ``masked`` or ``absent``.

    A ``masked`` day has a row without positive views and revenue, and an ``absent`` day has no row.
    Both are interpolated before modelling, so a high share of them makes a forecast less reliable.
    """
    tvv = guarded_unit_rate(col(REVENUE_COLUMN), col("topsnap_views"))
    history_df = with_measures(
        read_metrics(spark, source_dir).filter(calendar.forecast_history.holds())
    )
    point_date = when(col("tvv").isNotNull(), col("date"))
    first_date = F.min(point_date).over(TVV_SERIES.whole())
    last_date = F.max(point_date).over(TVV_SERIES.whole())
    trimmed_df = (
        distinct_by_series(history_df.select(*PUBLISHER_DAY_KEY, tvv.alias("tvv")))
        .withColumn("is_spanned", col("date").between(first_date, last_date))
        .filter("is_spanned")
    )
    status = (
        when(col("is_filled"), "absent")
        .when(isnull("tvv"), "masked")
        .otherwise("point")
    )
    return cap_history(
        fill_missing_dates(trimmed_df), DEFAULT_FORECAST_OPTIONS.history_days
    ).select(
        *PUBLISHER_DAY_KEY,
        row_number().over(TVV_SERIES.by_date()).alias("position"),
        status.alias("status"),
        "tvv",
    )


def tvv_gap_interpolation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return every day from a publisher's first point to its last, linearly interpolating gaps.

    ARIMA requires evenly spaced values. ``gap_days`` is the length of the gap that contains an
    interpolated day.
    """
    return interpolate_gaps(
        select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
    )


def tvv_spike_cleaning(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each point before and after replacing isolated spikes and dips with the local level.

    A single outlier could otherwise distort a model's coefficients or become its starting level.
    """
    points = select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
    return clean_spikes(points.withColumn("observed", col("tvv"))).select(
        *PUBLISHER_DAY_KEY,
        col("observed").alias("tvv"),
        "local_median",
        "is_outlier",
        col("tvv").alias("cleaned_tvv"),
    )


def tvv_step_adjustment(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Detect persistent level shifts in the cleaned series and adjust points to the current level.

    After a change in advertising rates, older days still reflect the dynamics of TVV but not its
    level. ``adjusted_tvv`` adds all subsequent steps to a point and can be negative.
    """
    cleaned_df = clean_spikes(
        select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
    )
    return adjust_steps(cleaned_df.withColumn("cleaned_tvv", col("tvv"))).select(
        *PUBLISHER_DAY_KEY,
        "cleaned_tvv",
        "is_step",
        "step_size",
        col("tvv").alias("adjusted_tvv"),
    )


def tvv_quarterly_adjustment(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the interpolated series before and after removing quarterly advertising seasonality.

    ``trend`` is the centered 91-day moving average and is null near the ends of a series. Series
    shorter than two quarters are not adjusted.
    """
    interpolated_df = tvv_gap_interpolation(spark, source_dir, calendar)
    return seasonal_adjust(interpolated_df.withColumn("unadjusted", col("tvv"))).select(
        *PUBLISHER_DAY_KEY,
        col("unadjusted").alias("tvv"),
        "trend",
        "is_seasonal",
        col("tvv").alias("adjusted_tvv"),
    )


def tvv_trend_smoothing(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the interpolated series and its three-day moving average.

    Both ends are padded with the edge value, which preserves the sum of the series.
    """
    interpolated_df = tvv_gap_interpolation(spark, source_dir, calendar)
    return smooth_trend(interpolated_df.withColumn("unsmoothed", col("tvv"))).select(
        *PUBLISHER_DAY_KEY,
        col("unsmoothed").alias("tvv"),
        col("tvv").alias("smoothed_tvv"),
    )


def tvv_series_preparation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the exact series the production models are trained on, alongside the raw points.

    The last 90 days go through spike removal, step adjustment, interpolation and smoothing, in
    that order. Start here when debugging a forecast.
    """
    points = select_tvv_series(
        read_metrics(spark, source_dir), calendar.forecast_history
    )
    return (
        prepare_series(points)
        .select(
            *PUBLISHER_DAY_KEY,
            col("observed").alias("raw_tvv"),
            "is_outlier",
            "is_step",
            col("tvv").alias("prepared_tvv"),
        )
        .fillna(False)
    )
