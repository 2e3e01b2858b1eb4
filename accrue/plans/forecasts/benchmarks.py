"""Naive TVV forecast baselines that a fitted model should outperform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    inline_outer,
    last,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
)

from accrue.operators.evaluation import forecast_errors
from accrue.operators.reshaping import unpivot_cases
from accrue.operators.selection import (
    select_tvv_actuals,
    select_tvv_points,
    select_tvv_series,
)
from accrue.operators.series import TVV_SERIES
from accrue.operators.simple_forecasts import get_last_points
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import PUBLISHER
from accrue.sources.tables import read_metrics

BAND_QUANTILES = {"low_ratio": 0.05, "median_ratio": 0.5, "high_ratio": 0.95}


def last_value_backtest(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Backtest a last-value forecast on the holdout period, with publishers sorted by MAE.

    The holdout period and error metrics match ``tvv_backtest``, so results are directly comparable.
    """
    metrics = read_metrics(spark, source_dir)
    backtest_calendar = calendar.held_back()
    predictions = (
        get_last_points(select_tvv_points(metrics, backtest_calendar.forecast_history))
        .withColumnRenamed("last_value", "forecast_tvv")
        .join(select_tvv_actuals(metrics, backtest_calendar.lagged), PUBLISHER, "left")
    )
    group_keys = [PUBLISHER, "last_date", "forecast_tvv"]
    errors = forecast_errors(predictions, group_keys, "forecast_tvv", "actual_tvv")
    return errors.orderBy(asc_nulls_last("mae"), PUBLISHER)


def rolling_baseline_backtest(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly rolling-origin errors for three baselines at horizons of one to three days.

    The baselines are the last observation and the trailing seven-day mean at the forecast origin,
    and the observation one week before the target. Each skips targets for which it has no data.
    """
    forecasts = [
        struct(
            lit(method).alias("method"),
            lit(horizon).alias("horizon"),
            baseline.alias("value"),
        )
        for horizon in range(1, calendar.lag_days + 1)
        for method, baseline in _build_baseline_forecasts(horizon).items()
    ]
    predictions = (
        select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
        .withColumns({"month": trunc("date", "month"), "forecasts": array(*forecasts)})
        .select("month", "tvv", inline_outer("forecasts"))
        .dropna()
    )
    return forecast_errors(
        predictions, ["month", "method", "horizon"], "value", "tvv"
    ).drop("mse")


def approx_error_bands(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate, per horizon, a 90% interval for the ratio of TVV to its value that many days earlier.

    Multiplying the last observed TVV by ``low_ratio`` and ``high_ratio`` gives an empirical
    prediction interval. All publishers are pooled, and the quantiles are approximate.
    """
    series = select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
    horizons = range(1, calendar.lag_days + 1)
    ratios = {
        horizon: try_divide("tvv", TVV_SERIES.days_earlier(horizon))
        for horizon in horizons
    }
    approx_quantiles = percentile_approx(
        "value", list(BAND_QUANTILES.values()), accuracy=5000
    )
    return (
        unpivot_cases(series, "horizon", ratios, [])
        .dropna()
        .groupBy("horizon")
        .agg(count("*").alias("pairs"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(BAND_QUANTILES)}
        )
        .drop("quantiles")
    )


def _build_baseline_forecasts(horizon: int) -> dict[str, Column]:
    return {
        "last_value": last("tvv").over(
            TVV_SERIES.days_between(Window.unboundedPreceding, -horizon)
        ),
        "week_mean": avg("tvv").over(TVV_SERIES.days_between(-horizon - 6, -horizon)),
        "same_weekday": TVV_SERIES.days_earlier(7),
    }
