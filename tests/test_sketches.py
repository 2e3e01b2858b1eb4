"""Check that approximate jobs stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest

from accrue.plans.features.analysis import HEAVY_TAILED_FEATURES, approx_feature_bins
from accrue.plans.forecasts.benchmarks import BAND_QUANTILES, approx_error_bands
from accrue.plans.reports.audits import approx_unpaid_publishers
from accrue.plans.series.diagnostics import TRACKED_QUANTILES, approx_tvv_quantiles
from accrue.statements import with_shared_relations
from tests.support import run_sql, table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(sql, source_dir):
    return run_sql(with_shared_relations(sql), source_dir).to_pandas()


def is_near_quantile(estimate, values, quantile, rank_error=0.001) -> bool:
    sorted_values = np.sort(values)
    low = max(math.floor((quantile - rank_error) * len(sorted_values)) - 1, 0)
    high = min(
        math.ceil((quantile + rank_error) * len(sorted_values)), len(sorted_values) - 1
    )
    return sorted_values[low] <= estimate <= sorted_values[high]


def test_monthly_quantiles(spark, folder):
    points = exact(
        "SELECT date_trunc('month', date)::DATE AS month, tvv FROM points", folder
    )
    actual = table(approx_tvv_quantiles(spark, folder), "month").set_index("month")
    assert actual.points.to_dict() == points.groupby("month").size().to_dict()
    for month, values in points.groupby("month").tvv:
        for name, quantile in TRACKED_QUANTILES.items():
            assert is_near_quantile(actual[name][month], values, quantile)


def test_feature_bins(spark, folder):
    rows = exact("FROM usable WHERE age BETWEEN 4 AND 63", folder)
    actual = table(approx_feature_bins(spark, folder), "feature", "cut")
    assert actual.cut.tolist() == list(range(1, 32)) * len(HEAVY_TAILED_FEATURES)
    for bin_edge in actual.itertuples():
        values = rows[bin_edge.feature].dropna()
        assert bin_edge.value_count == len(values)
        assert is_near_quantile(bin_edge.boundary, values, bin_edge.cut / 32)


def test_error_bands(spark, folder):
    pairs = exact(
        "SELECT a.age - b.age AS horizon, b.tvv / a.tvv AS ratio "
        "FROM points a JOIN points b USING (publisher_name) WHERE horizon BETWEEN 1 AND 3",
        folder,
    )
    actual = table(approx_error_bands(spark, folder), "horizon").set_index("horizon")
    assert actual.pairs.to_dict() == pairs.groupby("horizon").size().to_dict()
    for horizon, ratios in pairs.groupby("horizon").ratio:
        for name, quantile in BAND_QUANTILES.items():
            assert is_near_quantile(actual[name][horizon], ratios, quantile)


def test_unpaid_publishers(spark, folder):
    days = exact("FROM days WHERE age > 3", folder)
    ages = days.groupby("date").age.first()
    actual = table(approx_unpaid_publishers(spark, folder), "date")
    assert actual.date.tolist() == ages.index.tolist()
    for row, age in zip(actual.itertuples(), ages):
        active = days[days.age.between(age, age + 59) & (days.topsnap_views > 0)]
        unpaid = active[active.revenue_cad <= 0]
        assert row.active_days == len(active)
        assert row.active_publishers == pytest.approx(
            active.publisher_name.nunique(), rel=0.03
        )
        assert row.unpaid_publishers == pytest.approx(
            unpaid.publisher_name.nunique(), rel=0.03
        )
