"""Fixed-order forecasting models, used as baselines for models with automatic order selection."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    avg,
    col,
    count,
    covar_pop,
    datediff,
    explode,
    lag,
    lit,
    regr_avgy,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from accrue.functions.literals import array_literal
from accrue.functions.statistics import has_multiple_values
from accrue.operators.series import TVV_SERIES, SeriesSpec, collect_ordered_values

MIN_AUTOREGRESSION_PAIRS = 10
# A slope of 1 is non-stationary, even if floating-point error puts it just below 1.
MAX_STATIONARY_SLOPE = 1 - 1e-12
SMOOTHING_WEIGHTS = tuple(step / 20 for step in range(1, 21))
SQUARED_ERROR_TOLERANCE = 1e-9


def get_last_points(df: DataFrame, series: SeriesSpec = TVV_SERIES) -> DataFrame:
    """Return the ``last_date`` and ``last_value`` of each series."""
    return df.groupBy(*series.keys).agg(*_last_point(series))


def forecast_random_walk(
    df: DataFrame,
    dates: Column,
    confidence_level: float = 0.9,
    series: SeriesSpec = TVV_SERIES,
) -> DataFrame:
    """Forecast the last observed value, as in ARIMA(0,1,0).

    The prediction interval widens with the square root of the forecast horizon.
    """
    value = col(series.value)
    by_date = series.by_date()
    change = value - lag(value).over(by_date)
    days_apart = datediff("date", lag("date").over(by_date))
    models_df = (
        df.withColumn("variance", change * change / days_apart)
        .groupBy(*series.keys)
        .agg(*_last_point(series), avg("variance").alias("variance"))
    )
    z = NormalDist().inv_cdf((1 + confidence_level) / 2)
    margin = z * sqrt(col("variance") * col("days_ahead"))
    return _expand_to_dates(models_df, dates).select(
        *series.keys,
        "date",
        "days_ahead",
        col("last_value").alias("forecast_value"),
        (col("last_value") - margin).alias("lower_bound"),
        (col("last_value") + margin).alias("upper_bound"),
    )


def forecast_autoregression(
    df: DataFrame, dates: Column, series: SeriesSpec = TVV_SERIES
) -> DataFrame:
    """Fit ARIMA(1,0,0) by least squares and forecast recursively, one day at a time.

    Series with too few pairs of consecutive days or a non-stationary fit repeat their last value.
    """
    value = col(series.value)
    lagged = col("earlier")
    slope = when(
        has_multiple_values(lagged),
        try_divide(covar_pop(value, lagged), var_pop(lagged)),
    )
    is_valid_fit = (count(lagged) >= MIN_AUTOREGRESSION_PAIRS) & (
        F.abs(slope) < MAX_STATIONARY_SLOPE
    )
    intercept = regr_avgy(value, lagged) - slope * avg(lagged)
    models_df = (
        df.withColumn("earlier", series.days_earlier(1))
        .groupBy(*series.keys)
        .agg(
            *_last_point(series),
            count(lagged).alias("pairs"),
            when(is_valid_fit, intercept).otherwise(0.0).alias("intercept"),
            when(is_valid_fit, slope).otherwise(1.0).alias("slope"),
        )
    )
    forecast = aggregate(
        array_repeat(lit(0), "days_ahead"),
        "last_value",
        lambda level, _: col("intercept") + col("slope") * level,
    )
    return _expand_to_dates(models_df, dates).select(
        *series.keys,
        "date",
        "pairs",
        "intercept",
        "slope",
        forecast.alias("forecast_value"),
    )


def fit_exponential_smoothing(
    df: DataFrame,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
    series: SeriesSpec = TVV_SERIES,
) -> DataFrame:
    """Fit simple exponential smoothing, or ARIMA(0,1,1), by grid search over ``alphas``.

    Selects the ``alpha`` with the lowest sum of squared errors (SSE). Ties go to the largest one.
    """
    values, fits = col("values"), col("runs")

    def evaluate_alpha(alpha: Column) -> Column:
        def make_state(level: Column, sse: Column) -> Column:
            return struct(
                alpha.alias("alpha"), level.alias("level"), sse.alias("squares")
            )

        def update_state(acc: Column, value: Column) -> Column:
            error = value - acc.level
            return make_state(acc.level + alpha * error, acc.squares + error * error)

        return aggregate(values, make_state(values[0], lit(0.0)), update_state)

    best_fits = F.filter(
        fits,
        lambda fit: fit.squares <= array_min(fits.squares) + SQUARED_ERROR_TOLERANCE,
    )
    return (
        df.groupBy(*series.keys)
        .agg(collect_ordered_values(col(series.value)).alias("values"))
        .withColumn("points", size(values).cast("long"))
        .withColumn(
            "runs", transform(array_literal(list(alphas), "double"), evaluate_alpha)
        )
        .withColumn("best", array_max(best_fits))
        .select(
            *series.keys,
            "points",
            "best.alpha",
            sqrt(try_divide("best.squares", col("points") - 1)).alias("one_step_rmse"),
            col("best.level").alias(f"forecast_{series.value}"),
        )
    )


def _last_point(series: SeriesSpec) -> list[Column]:
    last = F.max(struct("date", series.value))
    return [last.date.alias("last_date"), last[series.value].alias("last_value")]


def _expand_to_dates(models_df: DataFrame, dates: Column) -> DataFrame:
    exploded_df = models_df.withColumn("date", explode(dates))
    return exploded_df.withColumn("days_ahead", datediff("date", "last_date"))
