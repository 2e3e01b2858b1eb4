import numpy as np
import pandas as pd
import pytest

from accrue.operators.day_effects import estimate_day_effects
from accrue.plans.series.diagnostics import market_day_effects
from accrue.statements import with_shared_relations
from tests.support import points, run_sql, table


def solve_least_squares_effects(points_pdf: pd.DataFrame) -> np.ndarray:
    """Return the minimum-norm least-squares effects, which average 0 per connected set of days."""
    design = pd.get_dummies(points_pdf.date, dtype=float).assign(value=points_pdf.tvv)
    demeaned = (
        design - design.groupby(points_pdf.publisher_name).transform("mean")
    ).to_numpy()
    return np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1], rcond=1e-10)[0]


def test_centers_each_connected_component_of_days_separately(spark):
    gap = [None]
    points_df = points(
        spark,
        a=[1, 2, None, 4] + gap * 6,
        b=[9, 7, 8] + gap * 4,
        c=[3, 1] + gap * 3,
        lonely=[5] + gap * 2,
        d=[2] + gap * 5 + [4, 9],
        e=[1, 3],
    )
    actual = table(estimate_day_effects(points_df), "date")
    assert actual.points.tolist() == [1, 1, 1, 2, 1, 2, 1, 1, 2, 2]
    np.testing.assert_allclose(
        actual.effect, solve_least_squares_effects(table(points_df, "date")), atol=1e-9
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_market_index_matches_least_squares_solution(spark, request, data):
    source_dir = request.getfixturevalue(data)
    points_pdf = run_sql(with_shared_relations("FROM points"), source_dir).to_pandas()
    expected = np.exp(
        solve_least_squares_effects(points_pdf.assign(tvv=np.log(points_pdf.tvv)))
    )
    actual = table(market_day_effects(spark, source_dir), "date")
    np.testing.assert_allclose(actual.market_index, expected, rtol=1e-9)
