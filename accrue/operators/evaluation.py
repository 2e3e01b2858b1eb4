"""Evaluate forecasts and predictions against actuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
)

from accrue.functions.statistics import (
    mean_absolute_error,
    mean_squared_error,
    pair_count,
    r2_score,
    root_mean_squared_error,
    total,
)
from accrue.operators.ordering import exact_medians, add_running_totals
from accrue.operators.reshaping import aggregate_by_case, fill_missing_cases
from accrue.operators.training import TrainingSet
from accrue.sources.schemas import PUBLISHER_DAY_KEY


def join_forecast_actuals(forecasts_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Left-join actuals to forecasts by publisher-day, keeping unmatched forecasts."""
    return forecasts_df.join(actuals_df, PUBLISHER_DAY_KEY, "left")


def forecast_errors(
    pairs_df: DataFrame,
    keys: Sequence[str],
    forecast_col: str,
    actual_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the count of non-null ``pairs``, error metrics and any ``extra_aggs`` per key."""
    pair_cols = col(forecast_col), col(actual_col)
    return pairs_df.groupBy(*keys).agg(
        pair_count(*pair_cols).alias("pairs"),
        mean_absolute_error(*pair_cols).alias("mae"),
        mean_squared_error(*pair_cols).alias("mse"),
        root_mean_squared_error(*pair_cols).alias("rmse"),
        *extra_aggs,
    )


def error_summary(
    errors_df: DataFrame,
    forecasters: Sequence[str],
    metrics: Sequence[str] = ("mae", "rmse"),
) -> DataFrame:
    """Return the mean and median across series of each ``<forecaster>_<metric>``, per metric."""
    columns = [
        f"{forecaster}_{metric}" for forecaster in forecasters for metric in metrics
    ]
    stats_df = exact_medians(
        errors_df.unpivot([], columns, "column", "error"), ["column"], "error"
    )

    def build_aggs(metric: str) -> list[Column]:
        def select_stat(forecaster: str, stat: str) -> Column:
            return when(col("column") == f"{forecaster}_{metric}", col(stat))

        return [
            total(select_stat(forecasters[0], "count")).alias("publishers"),
            *[
                F.max(select_stat(forecaster, stat)).alias(f"{forecaster}_{stat}")
                for forecaster in forecasters
                for stat in ("mean", "median")
            ],
        ]

    return aggregate_by_case(
        stats_df, "metric", {metric: build_aggs(metric) for metric in metrics}
    )


def distribution_shift(
    df: DataFrame, features: Sequence[str], is_new: Column
) -> DataFrame:
    """Compare old and new rows per feature by count, mean and Kolmogorov-Smirnov distance."""
    value = col("value")
    counts_df = (
        df.select(
            is_new.alias("is_new"), *[col(name).cast("double") for name in features]
        )
        .unpivot("is_new", list(features), "feature", "value")
        .dropna()
        .groupBy("feature", value)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    amounts = {"old_up_to": col("old"), "new_up_to": col("new")}
    old_cdf, new_cdf = (try_divide(name, f"{name}_total") for name in amounts)
    shifts_df = (
        add_running_totals(counts_df, ["feature"], ["value"], amounts)
        .groupBy("feature")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            try_divide(F.sum(col("old") * value), F.sum("old")).alias("old_mean"),
            try_divide(F.sum(col("new") * value), F.sum("new")).alias("new_mean"),
            F.max(F.abs(old_cdf - new_cdf)).alias("ks_distance"),
        )
    )
    return fill_missing_cases(
        shifts_df, "feature", features, counts=["old_rows", "new_rows"]
    )


def regression_metrics(prediction: Column, actual: Column) -> list[Column]:
    """Return aliased aggregate expressions for MAE, MSE, RMSE and R squared."""
    return [
        mean_absolute_error(prediction, actual).alias("mean_absolute_error"),
        mean_squared_error(prediction, actual).alias("mean_squared_error"),
        root_mean_squared_error(prediction, actual).alias("rmse"),
        r2_score(prediction, actual).alias("r2_score"),
    ]


def evaluate(scored_df: DataFrame, training: TrainingSet) -> DataFrame:
    """Return one row of regression metrics, plus the MAE of a mean-training-label baseline.

    The metrics are null if the test set or the training set is empty.
    """
    prediction = when(lit(training.size > 0), col(f"predicted_{training.label}"))
    actual = col(training.label).cast("double")
    baseline = lit(training.mean_label).cast("double")
    return scored_df.agg(
        lit(training.size).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
        *regression_metrics(prediction, actual),
        mean_absolute_error(baseline, actual).alias("baseline_mae"),
    )


def rank_by_error(error_col: str, tiebreak_col: str) -> Column:
    """Rank rows by ascending error. Intended for a table with one row per model."""
    return row_number().over(Window.orderBy(asc_nulls_last(error_col), tiebreak_col))
