"""Auto-ARIMA forecasting with one model per series, each stored as a table row.

Cleaning, stationarity tests, differencing and the forecast recursion all run natively in Spark, so
forecasting from a stored model table needs neither Python UDFs nor the source data. Order selection
follows Hyndman and Khandakar (2008): d by KPSS tests, then p, q and the constant by AICc.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    datediff,
    explode,
    get,
    greatest,
    lit,
    max_by,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
    zip_with,
)

from accrue.functions.statistics import (
    KPSS_MIN_VALUES,
    array_sum,
    array_tail,
    differences,
    differencing_order,
    kpss_statistic,
    bind_once,
    has_multiple_values,
)
from accrue.operators.arma_estimation import ALL_ORDERS, MAX_ORDER, fit_arma
from accrue.operators.series import (
    TVV_SERIES,
    SeriesSpec,
    adjust_steps,
    cap_history,
    clean_spikes,
    interpolate_gaps,
    seasonal_adjust,
    smooth_trend,
    collect_ordered_values,
)

MAX_DIFFERENCES = 2
# The trend is extrapolated in full for TREND_DAYS days, then damped by a factor of DAMPING per day.
TREND_DAYS = 10
DAMPING = 0.8


@dataclass(frozen=True)
class ForecastOptions:
    """Preprocessing and model order options for forecasting.

    ``history_days=None`` keeps all history, and ``smoothing_days=1`` disables smoothing.
    ``order`` fixes (p, d, q) for all series instead of selecting it per series.
    """

    history_days: int | None = 90
    clean_spikes: bool = True
    adjust_steps: bool = True
    smoothing_days: int = 3
    seasonal_period: int | None = None
    order: tuple[int, int, int] | None = None

    def __post_init__(self) -> None:
        p, d, q = self.order or (0, 0, 0)
        if min(p, d, q) < 0 or d > MAX_DIFFERENCES or p + q > MAX_ORDER:
            raise ValueError(
                f"order needs d <= {MAX_DIFFERENCES} and p + q <= {MAX_ORDER}"
            )


DEFAULT_FORECAST_OPTIONS = ForecastOptions()


def prepare_series(
    df: DataFrame,
    options: ForecastOptions = DEFAULT_FORECAST_OPTIONS,
    series: SeriesSpec = TVV_SERIES,
) -> DataFrame:
    """Preprocess observations into gap-free daily series for model fitting.

    Adds ``observed``, the raw value, and ``unsmoothed``, the value before the final smoothing step.
    """
    daily_df = df.withColumn("observed", col(series.value))
    if options.history_days is not None:
        daily_df = cap_history(daily_df, options.history_days, series)
    if options.clean_spikes:
        daily_df = clean_spikes(daily_df, series)
    if options.adjust_steps:
        daily_df = adjust_steps(daily_df, series)
    daily_df = interpolate_gaps(daily_df, series)
    if options.seasonal_period is not None:
        daily_df = seasonal_adjust(daily_df, options.seasonal_period, series)
    daily_df = daily_df.withColumn("unsmoothed", col(series.value))
    return smooth_trend(daily_df, options.smoothing_days, series)


def fit_auto_arima(
    df: DataFrame,
    options: ForecastOptions = DEFAULT_FORECAST_OPTIONS,
    series: SeriesSpec = TVV_SERIES,
) -> DataFrame:
    """Fit one model per non-empty series. Short and constant series fall back to a random walk.

    Each row holds the coefficients, the state that ``forecast`` needs, and ``last_value``, the last
    raw observation, which serves as the naive baseline forecast.
    """
    values = col("_values")
    should_fit = col("_varies") & (col("points") >= KPSS_MIN_VALUES)
    if options.order is None:
        orders = ALL_ORDERS
        order_d = differencing_order(
            kpss_statistic(values), kpss_statistic(differences(values))
        )
    else:
        orders = [options.order[::2]]
        order_d = lit(options.order[1])

    d, stationary = col("d"), col("_steady")
    mean = try_divide(array_sum(stationary), size(stationary))
    # The constant term is the mean for d = 0, an optional drift for d = 1, and zero otherwise.
    allow_drift = (d == 1) & should_fit & lit(options.order is None)
    candidate_means = (
        when(d == 0, F.array(mean))
        .when(allow_drift, F.array(lit(0.0), mean))
        .otherwise(F.array(lit(0.0)))
    )
    return (
        _collect_series(prepare_series(df, options, series), options, series)
        .withColumn("d", when(should_fit, order_d).otherwise(1))
        .withColumn("_steady", _apply_n_times(differences, values, d))
        .withColumn("_fit", fit_arma(stationary, candidate_means, should_fit, orders))
        .select(
            *series.keys,
            "last_date",
            "points",
            size("_fit.ar").alias("p"),
            "d",
            size("_fit.ma").alias("q"),
            "_fit.ar",
            "_fit.ma",
            "_fit.intercept",
            "_fit.sigma2",
            size(values).alias("series_days"),
            "last_value",
            "floor",
            F.slice(reverse(values), 1, MAX_ORDER + MAX_DIFFERENCES).alias(
                "recent_values"
            ),
            col("_fit.errors").alias("recent_errors"),
            "smoothing_variance",
            lit(options.smoothing_days // 2).alias("smoothing_reach"),
            "cycle",
        )
    )


def forecast(
    models: DataFrame, dates: Column, confidence_level: float = 0.9
) -> DataFrame:
    """Return one forecast row per model and element of the array ``dates``, at any horizon.

    Adds ``date``, ``days_ahead``, ``forecast_value``, its ``seasonal_effect`` component, and the
    prediction interval's ``lower_bound`` and ``upper_bound``. Dates on or before the model's last
    observation are dropped. Trends are damped at long horizons (Gardner and McKenzie, 1985), and
    forecasts are floored at zero for series that were never negative.
    """
    horizon = col("days_ahead")
    weights = col("_weights")
    cycle_day = try_mod(horizon - 1, size("cycle"))
    # The last smoothed values depend on unobserved days, which extends the effective horizon. The
    # noise removed by smoothing comes from the same shocks as the model error, so their standard
    # deviations add.
    variance_factor = _forecast_variance_factor(
        weights, col("ma"), horizon + col("smoothing_reach")
    )
    stddev = sqrt(col("sigma2") * variance_factor) + sqrt("smoothing_variance")
    margin = NormalDist().inv_cdf((1 + confidence_level) / 2) * stddev
    level = _point_forecast(weights, col("_pending"), col("intercept"), horizon)
    forecast_value = greatest(level + col("seasonal_effect"), "floor")
    return (
        models.withColumn("_weights", _integrated_ar_weights(col("ar"), col("d")))
        .withColumn("_pending", _initial_forecast_state(weights))
        .withColumn("date", explode(dates))
        .withColumn("days_ahead", datediff("date", "last_date"))
        .filter(horizon > 0)
        .withColumn("seasonal_effect", coalesce(get("cycle", cycle_day), lit(0.0)))
        .withColumns({"forecast_value": forecast_value, "_margin": margin})
        .withColumns(
            {
                "lower_bound": col("forecast_value") - col("_margin"),
                "upper_bound": col("forecast_value") + col("_margin"),
            }
        )
        .drop("_weights", "_pending", "_margin")
    )


def forecast_for_rows(
    models: DataFrame, df: DataFrame, series: SeriesSpec = TVV_SERIES
) -> DataFrame:
    """Run ``forecast`` for each distinct series and date in ``df``."""
    dates_df = df.groupBy(*series.keys).agg(collect_set("date").alias("_dates"))
    return forecast(models.join(dates_df, list(series.keys)), col("_dates")).drop(
        "_dates"
    )


def _collect_series(
    daily_df: DataFrame, options: ForecastOptions, series: SeriesSpec
) -> DataFrame:
    """Aggregate to one row per series.

    ``cycle`` holds one period of seasonal effects, starting the day after ``last_date``.
    """
    value = col(series.value)
    observed = col("observed")
    cycle = F.array().cast("array<double>")
    if (period := options.seasonal_period) is not None:
        last_cycle = F.slice(
            collect_ordered_values(col("seasonal_effect")), -period, period
        )
        cycle = when(bool_or("is_seasonal"), last_cycle).otherwise(cycle)
    return daily_df.groupBy(*series.keys).agg(
        F.max("date").alias("last_date"),
        count(observed).alias("points"),
        max_by(observed, "date").alias("last_value"),
        when(F.min(observed) >= 0, 0.0).alias("floor"),
        avg(F.pow(col("unsmoothed") - value, 2)).alias("smoothing_variance"),
        cycle.alias("cycle"),
        has_multiple_values(value).alias("_varies"),
        collect_ordered_values(value).alias("_values"),
    )


def _apply_n_times(
    func: Callable[[Column], Column], array: Column, times: Column
) -> Column:
    applied_once = func(array)
    return (
        when(times == 0, array)
        .when(times == 1, applied_once)
        .otherwise(bind_once(applied_once, func))
    )


def _integrated_ar_weights(ar: Column, d: Column) -> Column:
    """Return the lag weights for the undifferenced series: the AR polynomial times (1 - B)^d."""
    zero = F.array(lit(0.0))
    polynomial = concat(F.array(lit(-1.0)), ar)
    return array_tail(
        _apply_n_times(lambda p: differences(concat(zero, p, zero)), polynomial, d)
    )


def _initial_forecast_state(weights: Column) -> Column:
    """Return the contribution of past values and errors to each upcoming forecast day."""

    def compute_contributions(coefficients: Column, latest_first: Column) -> Column:
        def contribution_at(_: Column, offset: Column) -> Column:
            remaining = F.slice(coefficients, offset + 1, size(coefficients))
            return array_sum(
                transform(remaining, lambda weight, lag: weight * latest_first[lag])
            )

        return transform(coefficients, contribution_at)

    ma_contributions = compute_contributions(col("ma"), col("recent_errors"))
    return _add_arrays(
        compute_contributions(weights, col("recent_values")), ma_contributions
    )


def _point_forecast(
    weights: Column, initial_state: Column, intercept: Column, horizon: Column
) -> Column:
    """Return the recursive point forecast ``horizon`` days ahead, with trend damping."""
    damping = when(col("d") > 0, DAMPING).otherwise(1.0)

    def make_state(effects: Column, value: Column, damping_offset: Column) -> Column:
        return struct(
            effects.alias("effects"), value.alias("value"), damping_offset.alias("held")
        )

    def step(acc: Column, day: Column) -> Column:
        value = intercept + _first_or_zero(acc.effects)
        adjustment = (1 - F.pow(damping, greatest(day - TREND_DAYS, lit(0)))) * (
            value - acc.value
        )
        return make_state(
            _advance_state(acc.effects, weights, value), value, acc.held + adjustment
        )

    initial = make_state(initial_state, lit(0.0), lit(0.0))
    days = sequence(lit(1), horizon)
    return aggregate(days, initial, step, lambda acc: acc.value - acc.held)


def _forecast_variance_factor(weights: Column, ma: Column, horizon: Column) -> Column:
    """Return the forecast variance as a multiple of ``sigma2``: the sum of squared psi weights."""

    def make_state(effects: Column, variance_factor: Column) -> Column:
        return struct(effects.alias("effects"), variance_factor.alias("growth"))

    def step(acc: Column, _: Column) -> Column:
        psi = _first_or_zero(acc.effects)
        return make_state(
            _advance_state(acc.effects, weights, psi), acc.growth + psi * psi
        )

    initial = make_state(_add_arrays(weights, ma), lit(1.0))
    return aggregate(array_repeat(lit(0), horizon - 1), initial, step).growth


def _advance_state(effects: Column, weights: Column, value: Column) -> Column:
    return _add_arrays(
        array_tail(effects), transform(weights, lambda weight: weight * value)
    )


def _add_arrays(left: Column, right: Column) -> Column:
    zero = lit(0.0)
    return zip_with(left, right, lambda x, y: coalesce(x, zero) + coalesce(y, zero))


def _first_or_zero(array: Column) -> Column:
    return coalesce(get(array, 0), lit(0.0))
