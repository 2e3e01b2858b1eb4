import numpy as np
import pytest
from pyspark.sql.functions import lit, rand

from accrue.operators.arima import ForecastOptions, fit_auto_arima, forecast
from accrue.operators.series import SeriesSpec
from accrue.periods import DEFAULT_CALENDAR, Period
from tests.support import day, make_df, points, table

LAGGED_PERIOD = DEFAULT_CALENDAR.lagged


def options_without_preprocessing(**kwargs) -> ForecastOptions:
    return ForecastOptions(
        None, clean_spikes=False, adjust_steps=False, smoothing_days=1, **kwargs
    )


def simulate_arma(ar=(), ma=(), count=2000, seed=1) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=count)
    values = np.zeros(count)
    for t in range(5, count):
        values[t] = shocks[t] + sum(
            weight * values[t - lag] for lag, weight in enumerate(ar, 1)
        )
        values[t] += sum(weight * shocks[t - lag] for lag, weight in enumerate(ma, 1))
    return values


@pytest.mark.parametrize(("ar", "ma"), [([0.7], []), ([], [0.5]), ([0.5, -0.3], [0.4])])
def test_recovers_known_coefficients(spark, ar, ma):
    options = options_without_preprocessing(order=(len(ar), 0, len(ma)))
    model = fit_auto_arima(
        points(spark, a=50 + simulate_arma(ar, ma, 4000)), options
    ).first()
    assert model.ar + model.ma == pytest.approx(ar + ma, abs=0.05)
    assert model.intercept / (1 - sum(model.ar)) == pytest.approx(50, abs=0.2)
    assert model.sigma2 == pytest.approx(1, abs=0.1)


def test_selects_order_from_data(spark):
    noise = simulate_arma(count=400)
    series_df = points(
        spark,
        steady=50 + simulate_arma([0.5], count=400),
        wandering=50 + np.cumsum(noise + 0.5),
        swerving=50 + np.cumsum(np.cumsum(noise + 0.5)),
    )
    models = {
        model.publisher_name: model
        for model in fit_auto_arima(
            series_df, options_without_preprocessing()
        ).collect()
    }
    assert [models[name].d for name in ("steady", "wandering", "swerving")] == [0, 1, 2]
    assert models["steady"].p + models["steady"].q > 0
    assert models["wandering"].intercept > 0 == models["swerving"].intercept


@pytest.mark.parametrize(
    "order", [(2, 0, 1), (1, 1, 2), (0, 2, 1), (0, 0, 0), (0, 1, 0)]
)
def test_forecasts_match_reference_arima_recursion(spark, order):
    values = 50 + simulate_arma([0.4], [0.3], count=200)
    for _ in range(order[1]):
        values = np.cumsum(values - values.mean())
    models_df = fit_auto_arima(
        points(spark, a=values), options_without_preprocessing(order=order)
    )
    actual = table(
        forecast(models_df, Period(day(-3), day(4)).days(), confidence_level=0.95),
        "date",
    )
    model = actual.iloc[0]
    assert (model.p, model.d, model.q) == order

    def extrapolate(history, errors, intercept, shocks):
        differenced = list(np.diff(history, model.d))
        errors = list(errors)
        for shock in shocks:
            differenced.append(
                intercept
                + shock
                + np.dot(model.ar, differenced[::-1][: model.p])
                + np.dot(model.ma, errors[::-1][: model.q])
            )
            errors.append(shock)
        predictions = np.array(differenced[-len(shocks) :])
        for diff_order in reversed(range(model.d)):
            predictions = np.diff(history, diff_order)[-1] + np.cumsum(predictions)
        return predictions

    expected = extrapolate(values, model.recent_errors[::-1], model.intercept, [0] * 8)
    impulse_response = extrapolate(np.zeros(9), np.zeros(5), 0, [1] + [0] * 7)
    margin = 1.959963985 * np.sqrt(model.sigma2 * np.cumsum(impulse_response**2))
    np.testing.assert_allclose(actual.forecast_value, expected, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(
        actual.upper_bound - actual.lower_bound, 2 * margin, rtol=1e-8
    )


def test_short_and_constant_series_are_carried_forward_across_a_gap(spark):
    series_df = points(
        spark, last=-6, constant=[7.1, None, 7.1] * 20, single=[3], pair=[3, 6]
    )
    actual = table(
        forecast(fit_auto_arima(series_df), LAGGED_PERIOD.days()),
        "publisher_name",
        "date",
    )
    assert actual.forecast_value.tolist() == [7.1] * 3 + [5] * 3 + [3] * 3
    assert actual.days_ahead.tolist() == [3, 4, 5] * 3
    assert set(zip(actual.p, actual.d, actual.q)) == {(0, 1, 0)}


def test_long_horizon_forecast_is_damped_and_clipped_at_zero(spark):
    noise = simulate_arma(count=60) / 100
    steps = np.arange(60)
    series_df = points(spark, rising=100 + steps + noise, falling=65 - steps + noise)
    actual = table(
        forecast(
            fit_auto_arima(series_df, options_without_preprocessing()),
            lit([day(-1), day(200)]),
        ),
        "date",
    )
    by_publisher = actual.groupby("publisher_name").forecast_value.apply(list)
    # Ten undamped steps are followed by damped steps that sum to 0.8 + 0.64 + ... = 4.
    assert by_publisher["rising"] == pytest.approx([159 + 3, 159 + 14], abs=0.1)
    assert by_publisher["falling"] == pytest.approx([3, 0], abs=0.1)


def test_forecast_includes_seasonality(spark):
    weekly_pattern = [13, 9, 10, 8, 11, 7, 12]
    models_df = fit_auto_arima(
        points(spark, a=weekly_pattern * 6),
        options_without_preprocessing(seasonal_period=7),
    )
    actual = table(forecast(models_df, Period(day(-3), day(10)).days()), "date")
    assert actual.forecast_value.tolist() == pytest.approx(weekly_pattern * 2)
    assert actual.seasonal_effect.tolist() == pytest.approx(
        np.subtract(weekly_pattern * 2, 10)
    )


def test_supports_custom_series_spec(spark):
    weekly_pattern = [130, 120, 125, 118, 127, 115, 133]
    sales_df = make_df(
        spark, shop=[7] * 42, date=map(day, range(-42, 0)), units=weekly_pattern * 6
    )
    models_df = fit_auto_arima(
        sales_df, ForecastOptions(seasonal_period=7), SeriesSpec(("shop",), "units")
    )
    actual = table(forecast(models_df, Period(day(0), day(6)).days()), "date")
    assert actual.forecast_value.tolist() == pytest.approx(weekly_pattern)


def test_model_is_independent_of_other_series_and_row_order(spark):
    target_series = 50 + simulate_arma([0.6], count=80)
    other_series = {
        f"other{size}": 20 + simulate_arma([0.3], count=size, seed=size)
        for size in (6, 70, 90, 300)
    }
    combined_df = points(spark, a=target_series, **other_series).orderBy(rand(1))
    expected = fit_auto_arima(points(spark, a=target_series)).first()
    assert fit_auto_arima(combined_df).orderBy("publisher_name").first() == expected


def test_forecasts_only_dates_after_last_observation(spark):
    forecast_df = forecast(
        fit_auto_arima(points(spark, last=-2, a=[1, 2])), LAGGED_PERIOD.days()
    )
    assert [row.date for row in forecast_df.collect()] == [day(-1)]


def test_rejects_invalid_orders():
    for order in ((3, 0, 3), (0, 3, 0), (-1, 0, 0)):
        with pytest.raises(ValueError, match="order"):
            ForecastOptions(order=order)
