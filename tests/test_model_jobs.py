"""Check row selection and holdout accuracy of the revenue model jobs on the sample data."""

import numpy as np
import pytest

from accrue.functions.statistics import mean_absolute_error
from accrue.operators.encoding import NUMERIC_FEATURES
from accrue.plans.forests.selected import IMPRESSION_FEATURES, selected_columns_forest
from accrue.plans.forests.studies import lasso_revenue_model
from accrue.sources.warehouse import Warehouse
from accrue.statements import with_shared_relations
from tests.support import run_sql, table

PUBLISHER_DAY_KEY = ["publisher_name", "date"]
NUMERIC_COLUMNS = list(NUMERIC_FEATURES)


@pytest.fixture(scope="module")
def usable(query):
    return query("FROM usable").sort_values(PUBLISHER_DAY_KEY)


def test_every_model_family_beats_mean_baseline(result, usable):
    families = result("model_family_comparison").sort_values("position")
    assert set(families.family) == {
        "random_forest",
        "linear",
        "single_tree",
        "boosted_trees",
    }
    assert set(families.train_rows) == {usable.age.between(7, 66).sum()}
    assert set(families.test_rows) == {usable.age.between(4, 6).sum()}
    assert families.mae.is_monotonic_increasing
    assert (families.mae < 0.7 * families.baseline_mae).all()


def test_each_training_window_uses_its_date_range(result, usable):
    test_labels = usable.retained[usable.age.between(4, 6)]
    windows = result("training_window_comparison")
    assert sorted(windows.window_days) == [15, 30, 60, 120]
    for window in windows.itertuples():
        train_labels = usable.retained[usable.age.between(7, 6 + window.window_days)]
        assert (window.train_rows, window.test_rows) == (
            len(train_labels),
            len(test_labels),
        )
        assert window.baseline_mae == pytest.approx(
            (test_labels - train_labels.mean()).abs().mean()
        )
        assert window.mae < window.baseline_mae / 2


def test_ablating_tvv_increases_mae_most(result):
    ablations = result("forest_feature_ablation").set_index("feature_set")
    np.testing.assert_allclose(
        ablations.mae_ratio, ablations.mae / ablations.mae["all"]
    )
    assert ablations.mae.idxmax() == "no_tvv" and ablations.mae.nunique() == 4
    assert (ablations.mae < ablations.baseline_mae).all()


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_lasso_satisfies_optimality_conditions(spark, request, data):
    source_dir = request.getfixturevalue(data)
    columns = ", ".join(["retained", *NUMERIC_COLUMNS, "-age AS date"])
    sql = f"SELECT {columns} FROM usable WHERE age BETWEEN 4 AND 63"
    rows = run_sql(with_shared_relations(sql), source_dir).to_pandas().dropna()
    model = table(lasso_revenue_model(spark, source_dir), "term").set_index("term")
    weights = model.coefficient.drop("intercept")
    standardized = ((rows - rows.mean()) / rows.std(ddof=0))[weights.index]
    residuals = rows.retained - model.coefficient["intercept"] - standardized @ weights

    # KKT conditions: the gradient magnitude equals the L1 penalty, or is at most that for zero weights.
    neg_gradient = standardized.T @ residuals / len(rows)
    np.testing.assert_allclose(
        neg_gradient[weights != 0], np.sign(weights[weights != 0]), atol=1e-4
    )
    assert (
        neg_gradient[weights == 0].abs() <= 1
    ).all() and residuals.mean() == pytest.approx(0, abs=1e-6)
    assert set(model.fitted_rows) == {len(rows)}
    np.testing.assert_allclose(
        model.objective, (residuals**2).mean() / 2 + weights.abs().sum()
    )


def test_predicts_impressions_from_selected_columns(spark, sample_dir, query):
    warehouse = Warehouse(spark)
    scored_df = selected_columns_forest(spark, sample_dir, output_dir=warehouse.root)
    rows = table(scored_df, *PUBLISHER_DAY_KEY)
    days = query("FROM days WHERE age BETWEEN 1 AND 63 AND topsnap_views > 0")
    days = days.sort_values(PUBLISHER_DAY_KEY, ignore_index=True)
    assert (rows.is_labelled == (days.age > 3) & (days.sold_impressions > 0)).all()
    assert (rows.is_labelled == (rows.split != "score")).all()

    test_rows = rows[rows.split == "test"]
    mae = (
        (test_rows.predicted_sold_impressions - test_rows.sold_impressions).abs().mean()
    )
    metrics = warehouse.read("sold_impressions_forest_metrics").first()
    assert (
        metrics.mean_absolute_error == pytest.approx(mae)
        and mae < metrics.baseline_mae / 2
    )
    importances = table(
        warehouse.read("sold_impressions_forest_importances"), "feature"
    )
    assert importances.feature.tolist() == sorted(IMPRESSION_FEATURES)
