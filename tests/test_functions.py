from datetime import date

import pytest
from pyspark.sql.functions import col
from accrue.functions.measures import (
    audience_share_of_buckets,
    guarded_unit_rate,
    rate_to_amount,
    retained_revenue,
    unit_rate,
)
from accrue.functions.statistics import correlation, differences, kpss_statistic
from accrue.operators.evaluation import forecast_errors, regression_metrics
from accrue.periods import DEFAULT_CALENDAR, Period, RunCalendar
from tests.support import day, make_df


def test_calendar_windows():
    calendar = DEFAULT_CALENDAR
    backtest = DEFAULT_CALENDAR.held_back()
    assert calendar.lagged == Period(day(-3), day(-1))
    assert calendar.training == Period(day(-63), day(-4))
    assert calendar.forecast_history == Period(day(-123), day(-4))
    assert backtest.lagged == Period(day(-6), day(-4))
    assert backtest.forecast_history == Period(day(-126), day(-7))
    assert RunCalendar(date(2024, 3, 2), lag_days=1).settled == Period(
        last=date(2024, 2, 29)
    )


def test_unit_rates(spark):
    df = make_df(
        spark, gross=[20.0, 0, -20, 20, None, -20], views=[10_000] * 3 + [0, 5, -10_000]
    )
    amount = retained_revenue(col("gross"))
    views = col("views")
    rate = unit_rate(amount, views)
    actual = df.select(
        rate, guarded_unit_rate(amount, views), rate_to_amount(rate, views)
    )
    rates, guarded_rates, round_trip_amounts = zip(*actual.collect())
    assert rates == (10, 0, -10, None, None, 10)
    assert guarded_rates == (10, None, None, None, None, None)
    assert round_trip_amounts == (10, 0, -10, None, None, -10)


def test_audience_share_edge_cases(spark):
    df = make_df(spark, a=[55, 1, -1, 0, 3, 2**62], b=[45, 31, 33, 0, None, 2**62])
    shares = [
        share
        for (share,) in df.select(
            audience_share_of_buckets(["a"], ["a", "b"])
        ).collect()
    ]
    assert shares == [0.55, 0.0313, -0.0313, None, None, 0.5]


@pytest.mark.parametrize("factor", [1, 7, 999_983])
def test_audience_share_rounds_half_away_from_zero(spark, factor):
    df = spark.range(20_001).withColumns(
        {"a": col("id") * factor, "b": (20_000 - col("id")) * factor}
    )
    actual = df.select("id", audience_share_of_buckets(["a"], ["a", "b"])).collect()
    assert all(share == (count + 1) // 2 / 1e4 for count, share in actual)


def test_forecast_errors_skip_missing_actuals(spark):
    df = make_df(spark, key="aaab", forecast=[10.0] * 4, actual=[11.0, 7.0, None, None])
    errors = sorted(forecast_errors(df, ["key"], "forecast", "actual").collect())
    assert errors == [("a", 2, 2, 5, pytest.approx(5**0.5)), ("b", 0, None, None, None)]


def test_regression_metrics(spark):
    df = make_df(spark, label=[1.0, 2, 3, 4], same=[0.1] * 4, guess=[2.0, 2, 4, 4])
    metrics = df.agg(*regression_metrics(col("guess"), col("label"))).first()
    assert tuple(metrics) == pytest.approx((0.5, 0.5, 0.5**0.5, 0.6))
    assert (
        df.agg(*regression_metrics(col("guess"), col("same"))).first().r2_score is None
    )


def test_correlation_is_null_when_paired_values_have_zero_variance(spark):
    df = make_df(spark, x=[0.1] * 9 + [5.0], y=[*range(9), None], z=range(0, -10, -1))
    x, y, z = map(col, "xyz")
    actual = df.repartition(3).agg(
        correlation(x, y), correlation(y, z), correlation(y, z, 10)
    )
    assert actual.first() == (None, pytest.approx(-1), None)


def test_array_statistics_of_short_and_constant_arrays(spark):
    df = make_df(spark, values=[[], [1.0], [1.0, 4.0, 2.0], [0.1] * 30])
    diffs, kpss_stats = zip(
        *df.select(differences(df["values"]), kpss_statistic(df["values"])).collect()
    )
    assert diffs == ([], [], [3, -2], [0] * 29)
    assert kpss_stats == (None,) * 4
