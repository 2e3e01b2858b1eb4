from statistics import mean, median

import numpy as np
import pytest

from accrue.operators.series import (
    SeriesSpec,
    adjust_steps,
    cap_history,
    clean_spikes,
    interpolate_gaps,
    seasonal_adjust,
    smooth_trend,
)
from accrue.plans.series.cleaning import tvv_series_preparation
from accrue.statements import with_shared_relations
from tests.support import points, run_sql, table


def test_gaps_are_linearly_interpolated(spark):
    filled = table(interpolate_gaps(points(spark, a=[10, None, None, 16, 15])), "date")
    assert filled.tvv.tolist() == [10, 12, 14, 16, 15]
    assert filled.gap_days.tolist() == [0, 2, 2, 0, 0]


def test_history_is_capped_in_calendar_days(spark):
    assert table(
        cap_history(points(spark, a=[1, 2, None, 4]), 3), "date"
    ).tvv.tolist() == [2, 4]


def test_clean_spikes_replaces_only_outliers(spark):
    cleaned = table(clean_spikes(points(spark, a=[10, 11, 10, 50, 10, 11, 10])), "date")
    assert cleaned.tvv.tolist() == [10, 11, 10, 10, 10, 11, 10]


def test_level_shift_adjusts_preceding_values(spark):
    adjusted = table(adjust_steps(points(spark, a=[10] * 15 + [20] * 15)), "date")
    assert adjusted.step_size.dropna().to_dict() == {15: 10}
    assert adjusted.tvv.tolist() == [20] * 30


def test_step_detection_breaks_ties_by_earliest_date(spark):
    adjusted = table(
        adjust_steps(points(spark, a=[0.1] * 15 + [0.4] + [0.7] * 15)), "date"
    )
    assert adjusted.index[adjusted.is_step].tolist() == [15]


def test_linear_trend_has_no_spikes_or_steps(spark):
    trend = list(range(10, 40))
    assert (
        table(adjust_steps(clean_spikes(points(spark, a=trend))), "date").tvv.tolist()
        == trend
    )


@pytest.mark.parametrize(
    ("window", "expected"),
    [(1, [3, 6, 9, 18]), (3, [4, 6, 11, 15]), (5, [4.8, 7.8, 10.8, 13.8])],
)
def test_smoothing_pads_with_edge_values(spark, window, expected):
    df = points(spark, a=[3, 6, 9, 18]).toDF("shop", "date", "sales")
    smoothed_df = smooth_trend(df, window, SeriesSpec(keys=("shop",), value="sales"))
    assert table(smoothed_df, "date").sales.tolist() == pytest.approx(expected)


def test_seasonal_adjustment_requires_two_full_periods(spark):
    week = [13, 9, 10, 8, 11, 7, 12]
    df = points(spark, long=week * 2, short=(week * 2)[1:])
    adjusted = (
        table(seasonal_adjust(df, period=7), "date").groupby("publisher_name").tvv
    )
    assert adjusted.get_group("long").tolist() == pytest.approx([10] * 14)
    assert adjusted.get_group("short").tolist() == (week * 2)[1:]


def test_rejects_even_window_sizes(spark):
    for operator in (smooth_trend, seasonal_adjust):
        with pytest.raises(ValueError, match="odd"):
            operator(points(spark, a=[1]), 4)


def preprocess_with_numpy(days: list[int], values: list[float]) -> np.ndarray:
    cleaned = []
    for i, value in enumerate(values):
        window = values[max(i - 3, 0) : i + 4]
        window_median = median(window)
        threshold = max(
            3 * 1.4826 * median(abs(x - window_median) for x in window),
            0.2 * window_median,
        )
        cleaned.append(
            window_median if abs(value - window_median) > threshold else value
        )

    adjusted = np.array(cleaned)
    shifts = np.zeros(len(values))
    if len(values) >= 14:
        drift = median(np.diff(cleaned))
        threshold = max(4.1934 * median(abs(np.diff(cleaned) - drift)), 1e-9)
        for i in range(7, len(values) - 6):
            shifts[i] = mean(cleaned[i : i + 7]) - mean(cleaned[i - 7 : i]) - 7 * drift
        for i in np.flatnonzero(abs(shifts) > threshold):
            if np.argmax(abs(shifts[i - 7 : i + 8])) == 7:
                adjusted[:i] += shifts[i]

    filled = np.interp(np.arange(days[0], days[-1] + 1), days, adjusted)
    return np.convolve(np.pad(filled, 1, mode="edge"), np.ones(3) / 3, mode="valid")


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_series_preparation_matches_numpy_reference(spark, request, data):
    source_dir = request.getfixturevalue(data)
    prepared = table(tvv_series_preparation(spark, source_dir), "date").groupby(
        "publisher_name"
    )
    model_points = run_sql(
        with_shared_relations("FROM model_points"), source_dir
    ).to_pandas()
    assert set(prepared.groups) == set(model_points.publisher_name)
    for publisher, raw_series in model_points.sort_values("date").groupby(
        "publisher_name"
    ):
        actual = prepared.get_group(publisher)
        expected = preprocess_with_numpy(
            (-raw_series.age).tolist(), raw_series.tvv.tolist()
        )
        np.testing.assert_allclose(actual.prepared_tvv, expected, rtol=1e-9)
        assert actual.raw_tvv.dropna().tolist() == raw_series.tvv.tolist()
        assert not (actual.raw_tvv.isna() & (actual.is_outlier | actual.is_step)).any()
