"""Forecast TVV for the days whose revenue has not arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, size

from accrue.operators.arima import (
    DEFAULT_FORECAST_OPTIONS,
    ForecastOptions,
    fit_auto_arima,
    forecast,
)
from accrue.operators.report import impute_lagged_metric
from accrue.operators.selection import select_tvv_points, select_tvv_series
from accrue.operators.series import QUARTER_DAYS, TVV_SERIES, cap_history
from accrue.operators.simple_forecasts import (
    forecast_autoregression,
    fit_exponential_smoothing,
    forecast_random_walk,
)
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.origins import compute_model_fingerprint
from accrue.sources.schemas import PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics
from accrue.sources.warehouse import Warehouse

TVV_MODELS_TABLE = "tvv_models"
MODEL_SUMMARY_COLUMNS = [
    PUBLISHER,
    "last_date",
    "points",
    "p",
    "d",
    "q",
    "ar",
    "ma",
    "intercept",
    "sigma2",
]


def store_tvv_models(
    metrics: DataFrame,
    calendar: RunCalendar,
    warehouse: Warehouse,
    table_name: str = TVV_MODELS_TABLE,
) -> DataFrame:
    """Fit a model for each publisher with a recent observation and overwrite the models table."""
    models = fit_auto_arima(select_tvv_series(metrics, calendar.forecast_history))
    warehouse.replace(
        table_name,
        models,
        properties={"origin": compute_model_fingerprint(metrics, calendar)},
    )
    return warehouse.read(table_name)


def tvv_model_fit(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the production models, and return their ARIMA orders and coefficients.

    Each publisher with revenue in the forecast history gets a model fitted on the 90 days ending on
    its last day with revenue. ``points`` counts the days with revenue in that window.
    """
    metrics = read_metrics(spark, source_dir)
    return store_tvv_models(metrics, calendar, Warehouse(spark, output_dir)).select(
        *MODEL_SUMMARY_COLUMNS
    )


def tvv_forecast(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the models, then forecast TVV per publisher and lagged day with 90% intervals.

    If a publisher's revenue history ends early, the forecast spans the gap and has wider intervals.
    ``days_ahead`` is the forecast horizon.
    """
    metrics = read_metrics(spark, source_dir)
    models = store_tvv_models(metrics, calendar, Warehouse(spark, output_dir))
    return forecast(models, calendar.lagged.days()).select(
        *PUBLISHER_DAY_KEY, "days_ahead", "forecast_value", "lower_bound", "upper_bound"
    )


def tvv_imputed_series(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each publisher's full observed TVV history, extended with the forecast days.

    The report uses this TVV as input to the forest. Observed values are not cleaned, so zero,
    negative or null revenue carries through to TVV.
    """
    metrics = read_metrics(spark, source_dir)
    models = fit_auto_arima(select_tvv_series(metrics, calendar.forecast_history))
    series = impute_lagged_metric(metrics, models, calendar, measures=())
    return series.select(*PUBLISHER_DAY_KEY, "tvv", "is_imputed")


def tvv_quarterly_forecast(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast TVV for the lagged days using full-history models with quarterly seasonality.

    This is an alternative to the production models, whose history is too short to estimate
    seasonality. Series shorter than two quarters are modeled as non-seasonal.
    """
    is_current = bool_or(calendar.forecast_history.holds()).over(TVV_SERIES.whole())
    series = select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
    models = fit_auto_arima(
        series.withColumn("is_current", is_current).filter("is_current"),
        ForecastOptions(history_days=None, seasonal_period=QUARTER_DAYS),
    )
    return forecast(models, calendar.lagged.days()).select(
        *PUBLISHER_DAY_KEY,
        "series_days",
        (size("cycle") > 0).alias("is_seasonal"),
        "forecast_value",
        "seasonal_effect",
    )


def random_walk_forecast(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Carry the last observation forward over the lagged days, with 90% prediction intervals.

    Observations are not cleaned. A publisher with a single observation has no variance estimate, so
    its bounds are null.
    """
    series = select_tvv_series(
        read_metrics(spark, source_dir), calendar.forecast_history
    )
    return forecast_random_walk(
        cap_history(series, DEFAULT_FORECAST_OPTIONS.history_days),
        calendar.lagged.days(),
    )


def autoregressive_forecast(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast TVV for the lagged days with an AR(1) model per publisher.

    The forecast reverts from the last observation toward the publisher's long-run mean, faster when
    ``slope`` is closer to zero. Observations are not cleaned.
    """
    series = select_tvv_series(
        read_metrics(spark, source_dir), calendar.forecast_history
    )
    return forecast_autoregression(
        cap_history(series, DEFAULT_FORECAST_OPTIONS.history_days),
        calendar.lagged.days(),
    )


def exponential_smoothing_forecast(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast each publisher's TVV by exponential smoothing with the best-fitting ``alpha``.

    An ``alpha`` near 1 means that only the last day matters, while one near 0 means that values
    fluctuate around a stable level. The forecast is constant across all horizons.
    """
    return fit_exponential_smoothing(
        select_tvv_points(read_metrics(spark, source_dir), calendar.settled)
    )
