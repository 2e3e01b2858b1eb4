"""Test jobs on small inputs against hand-calculated expected results."""

from operator import itemgetter

import pytest

from accrue.catalog import discover_jobs
from tests.support import day, metric, make_timestamp, make_update, write_sources


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_job(job_name, **tables):
        rows = discover_jobs()[job_name](
            spark, write_sources(tmp_path, **tables)
        ).collect()
        rounded = [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]
        return sorted(rounded, key=itemgetter(0, 1, 2))

    return run_job


def make_payment(page_name, day_offset, amount):
    return {"date": day(day_offset), "page_name": page_name, "net_proceeds": amount}


def test_page_name_suggestions(rows_of):
    assert rows_of(
        "page_name_suggestions",
        daily_metrics=[metric(name, -5) for name in ("Big Show", "Twin", "TWIN")],
        revenue_share=[
            make_payment("Big Show", -9, 100.0),
            *[make_payment("big\u00a0show", -8, 1.5)] * 2,
            make_payment("big\u00a0show", -5, 2.0),
            make_payment("twin ", -5, None),
            make_payment("stranger", -6, 4.0),
        ],
    ) == [
        ("big\u00a0show", 2, day(-8), day(-5), 3.5, 1, "Big Show"),
        ("stranger", 1, day(-6), day(-6), 4, 0, None),
        ("twin ", 1, day(-5), day(-5), 0, 2, None),
    ]


def test_exclusion_list_review(rows_of):
    revenues = {"eight": [0] * 8, "seven": [0] * 7, "earner": [5, 5, 0], "even": [5, 0]}
    assert rows_of(
        "exclusion_list_review",
        daily_metrics=[
            metric(name, -age, cad)
            for name in revenues
            for age, cad in enumerate(revenues[name], 4)
        ],
        excluded_publishers=[
            {"publisher_name": name} for name in ("earner", "even", "gone", "gone")
        ],
    ) == [
        ("earner", "remove", 2, 1),
        ("eight", "add", 0, 8),
        ("gone", "check_name", 0, 0),
    ]


def test_feature_drift(rows_of):
    baseline_rows = [metric("a", -123, 2.0), metric("a", -64, 6.0)]
    recent_rows = [
        metric("a", n - 63, 4.0 + 2 * n, total_time_viewed=None) for n in range(4)
    ]
    excluded_rows = [metric("a", -124), metric("a", -3), metric("a", -9, 0.0)]
    assert rows_of(
        "feature_drift",
        daily_metrics=baseline_rows + baseline_rows + recent_rows + excluded_rows,
    ) == [
        ("demo_age_25_to_34", 2, 4, 30, 30, 0),
        ("mature_audience", 2, 4, 0.55, 0.55, 0),
        ("post_snap_revenue_cad", 2, 4, 2, 3.5, 0.5),
        ("topsnap_views", 2, 4, 10_000, 10_000, 0),
        ("total_time_viewed", 2, 0, 5e9, None, None),
        ("tvv", 2, 4, 2, 3.5, 0.5),
    ]


def test_autoregressive_forecast(rows_of):
    # The gap between TVV and 10 halves each day, with TVV reaching 11 on the last day.
    decaying_series = [metric("a", -5 - age, 2.0 * (10 + 2**age)) for age in range(11)]
    short_series = [metric("b", -5, 8.0), metric("b", -4, 6.0)]
    assert rows_of(
        "autoregressive_forecast", daily_metrics=decaying_series + short_series
    ) == [
        ("a", day(-3), 10, 5, 0.5, 10.25),
        ("a", day(-2), 10, 5, 0.5, 10.125),
        ("a", day(-1), 10, 5, 0.5, 10.0625),
        *[("b", day(offset), 1, 0, 1, 3) for offset in (-3, -2, -1)],
    ]


def test_rate_baseline_evaluation(rows_of):
    # Training revenue per 10,000 views is 10 for publisher "a" and 25 across all publishers.
    # The test labels are 12 and 20.
    train_rows = [
        metric("a", -66, 20.0),
        metric("b", -7, 180.0, 30_000),
        metric("a", -67, 999.0),
    ]
    test_rows = [metric("a", -6, 24.0), metric("new", -4, 40.0)]
    assert rows_of(
        "rate_baseline_evaluation", daily_metrics=train_rows + test_rows
    ) == [(2, 2, 3.5, 3.5, 14.5, 3.807887, 0.09375)]


def test_settlement_lag_profile(rows_of):
    assert rows_of(
        "settlement_lag_profile",
        metric_updates=[
            make_update(1, metric("a", 0), make_timestamp(3, hours=23)),
            make_update(2, metric("a", 0, 0.0), make_timestamp(5)),
            make_update(
                3, metric("a", 1), make_timestamp(2), received=make_timestamp(9)
            ),
            make_update(4, metric("a", 2, None), make_timestamp(9)),
            make_update(5, metric("a", -1), make_timestamp(20)),
            make_update(6, metric("b", 0, -1.0), make_timestamp(1)),
        ],
    ) == [("a", 3, 2, 1, 1, 5.5, 8), ("b", 1, 0, 0, 0, None, None)]


def test_revenue_restatements(rows_of):
    amounts = [20.0, 25.0, None, 30.0, 10.0]
    assert rows_of(
        "revenue_restatements",
        daily_metrics=[metric("a", -5, 20.0)],
        metric_updates=[
            make_update(
                n,
                metric("a", -5, amount),
                make_timestamp(n // 2),
                received=make_timestamp(9 - n),
            )
            for n, amount in enumerate(amounts, 1)
        ],
    ) == [
        (2, "a", day(-5), 20, 25, "raised"),
        (3, "a", day(-5), 25, None, "withdrawn"),
        (5, "a", day(-5), 30, 10, "lowered"),
    ]


def test_revenue_completion_curve(rows_of):
    assert rows_of(
        "revenue_completion_curve",
        metric_updates=[
            make_update(1, metric("a", 0, 10.0), make_timestamp(1, hours=0)),
            make_update(2, metric("b", 0, 40.0), make_timestamp(2)),
            make_update(3, metric("b", 0, 30.0), make_timestamp(3)),
            make_update(
                4, metric("b", 0, 99.0), make_timestamp(1), received=make_timestamp(6)
            ),
        ],
    ) == [
        (day(0), 1, 0, 0, 20, 0),
        (day(0), 2, 1, 5, 20, 0.25),
        (day(0), 3, 2, 25, 20, 1.25),
        *[(day(0), age, 2, 20, 20, 1) for age in range(4, 15)],
    ]


def test_estimate_replay(rows_of):
    assert rows_of(
        "estimate_replay",
        daily_metrics=[
            metric("a", -300, 2.0),
            metric("a", -200, 8.0),
            metric("a", -100, 0.0),
            metric("a", -9, 20.0),
            metric("a", -1, None, 5000),
            metric("b", -3, None),
        ],
        metric_updates=[
            make_update(1, metric("a", -9, 0.0), make_timestamp(0)),
            make_update(2, metric("a", -1, 14.0, 20_000), make_timestamp(1)),
        ],
    ) == [
        (day(0), "a", day(-1), 5000, day(-9), 5, 7),
        (day(0), "b", day(-3), 10_000, None, None, None),
        (day(1), "a", day(-1), 5000, day(-200), 2, 7),
        (day(2), "a", day(-1), 20_000, day(-200), 8, 7),
    ]


FEED = [
    make_update(1, metric("a", 0, 30.0), make_timestamp(3)),
    make_update(
        2, metric("a", 0, None, 4000), make_timestamp(0), received=make_timestamp(5)
    ),
    *[make_update(3, metric("b", 0, -2.0, 5000), make_timestamp(3))] * 2,
    make_update(4, metric("c", 1, None, 700), make_timestamp(1)),
    make_update(5, metric(None, 1), make_timestamp(1)),
]


def test_stream_daily_totals(rows_of):
    assert rows_of("stream_daily_totals", metric_updates=FEED) == [
        (day(0), 2, 1, 15_000, 14, 15),
        (day(1), 1, 0, 700, 0, None),
    ]


def test_stream_revenue_estimates(rows_of):
    assert rows_of(
        "stream_revenue_estimates",
        metric_updates=FEED,
        daily_metrics=[
            metric("b", -9, 16.0),
            metric("b", -4, 0.0),
            metric("b", -3, 99.0),
        ],
        publisher_profile=[{"publisher_name": "b", "general_show_split": 0.25}],
    ) == [
        ("a", day(0), 1, 10_000, False, 15, None),
        ("b", day(0), 3, 5000, True, 4, 1),
        ("c", day(1), 4, 700, True, None, None),
    ]


def test_stream_proceeds_match(rows_of):
    assert rows_of(
        "stream_proceeds_match",
        metric_updates=FEED,
        share_updates=[
            make_update(11, make_payment("a", 0, 6.0), make_timestamp(4)),
            make_update(12, make_payment("a", 0, 8.0), make_timestamp(4)),
            make_update(13, make_payment("B", 0, 2.0), make_timestamp(4)),
            make_update(14, make_payment("c", 1, 2.0), make_timestamp(0)),
        ],
        exchange_rates=[{"date": day(0), "cad": 1.25}],
    ) == [
        ("B", day(0), "proceeds_only", None, 13, None, 2.5),
        ("a", day(0), "matched", 1, 12, 15, 10),
        ("b", day(0), "metrics_only", 3, None, -1, None),
        ("c", day(1), "matched", 4, 14, None, None),
    ]
