"""Experiments that evaluate the design choices of the revenue model.

Most use a time-based split, training on earlier days and testing on the latest settled days.
Production always predicts days after its training data, so a random split would be too optimistic.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, unix_date, when

from accrue.functions.statistics import total
from accrue.operators.alternatives import (
    fit_and_predict,
    fit_lasso,
    build_candidate_estimators,
)
from accrue.operators.arima import fit_auto_arima, forecast
from accrue.operators.encoding import FEATURES, NUMERIC_FEATURES
from accrue.operators.evaluation import evaluate, regression_metrics, rank_by_error
from accrue.operators.forest import (
    PREDICTION_COLUMN,
    PRODUCTION_SETTINGS,
    Forest,
    ForestSettings,
)
from accrue.operators.ordering import exact_medians
from accrue.operators.reshaping import union_with_label, union_all
from accrue.operators.selection import (
    REVENUE_COLUMN,
    select_feature_rows,
    recent_mean_audience,
    select_tvv_series,
)
from accrue.operators.training import TrainingSet, train_test_split
from accrue.operators.tuning import CANDIDATES
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.runtime import map_concurrently, materialize, run_concurrently
from accrue.sources.schemas import PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics

TRAINING_WINDOWS = (15, 30, 60, 120)
ABLATIONS = {
    "all": (),
    "no_tvv": ("tvv",),
    "no_date": ("date",),
    "no_demographics": ("demo_age_25_to_34", "mature_audience"),
}
PENALTIES = ("l1_reg", "l2_reg", "min_split_loss")


def model_family_comparison(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare the random forest with a linear model, a decision tree and boosted trees.

    All four use the same encoded features and the same holdout days. ``position`` ranks them by
    MAE.
    """
    train_df, test_df = _split_by_time(read_metrics(spark, source_dir), calendar)
    training_set = TrainingSet.of(train_df)

    def evaluate_family(family: Estimator | ForestSettings) -> DataFrame:
        if isinstance(family, ForestSettings):
            return _compute_error_metrics(
                Forest.fit(training_set, family).predict(test_df), training_set
            )
        return _compute_error_metrics(
            fit_and_predict(family, training_set, test_df), training_set
        )

    results = map_concurrently(
        spark,
        evaluate_family,
        {"random_forest": PRODUCTION_SETTINGS, **build_candidate_estimators()},
    )
    return union_with_label("family", results).withColumn(
        "position", rank_by_error("mae", "family")
    )


def training_window_comparison(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare the forest's errors on the same holdout days across training window lengths.

    A short window adapts to platform changes, while a long one has more rows. The encoding is
    fitted per window, so the test set may contain unseen publishers.
    """
    metrics = read_metrics(spark, source_dir)
    holdout_calendar = calendar.held_back()
    full_period = calendar.latest_settled(max(TRAINING_WINDOWS) + calendar.lag_days)
    features_df = materialize(select_feature_rows(metrics, full_period))
    test_df = features_df.filter(holdout_calendar.lagged.holds())
    train_dfs = {
        days: features_df.filter(holdout_calendar.latest_settled(days).holds())
        for days in TRAINING_WINDOWS
    }
    results = map_concurrently(
        spark,
        lambda train_df: _evaluate_forest(TrainingSet.of(train_df), test_df),
        train_dfs,
    )
    return union_with_label("window_days", results)


def forest_feature_ablation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Measure the contribution of TVV, date and demographics by training a forest without each.

    ``mae_ratio`` is relative to the forest trained on all features. A value near 1 means the
    dropped features are not needed.
    """
    train_df, test_df = _split_by_time(read_metrics(spark, source_dir), calendar)

    def evaluate_ablation(dropped_features: tuple[str, ...]) -> DataFrame:
        features = [feature for feature in FEATURES if feature not in dropped_features]
        return _evaluate_forest(TrainingSet.of(train_df, features=features), test_df)

    results = map_concurrently(spark, evaluate_ablation, ABLATIONS)
    full_mae = F.max(when(col("feature_set") == "all", col("mae"))).over(
        Window.partitionBy()
    )
    errors = union_with_label("feature_set", results)
    return errors.withColumn("mae_ratio", try_divide("mae", full_mae))


def forest_regularization_sweep(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sweep each regularization penalty of the production forest and report tree size and error.

    Returns one row per penalty and candidate value, with all other settings as in production. Each
    row's forest is trained with its own penalties on the same random train/test split.
    """
    metrics = read_metrics(spark, source_dir)
    train_df, test_df = train_test_split(
        materialize(select_feature_rows(metrics, calendar.training))
    )
    training_set = TrainingSet.of(
        train_df, stand_ins=recent_mean_audience(metrics, calendar)
    )

    def evaluate_settings(settings: ForestSettings) -> DataFrame:
        forest = Forest.fit(training_set, settings)
        return _compute_error_metrics(forest.predict(test_df), training_set).select(
            *[lit(getattr(settings, name)).alias(name) for name in PENALTIES],
            lit(settings == PRODUCTION_SETTINGS).alias("is_production"),
            *[lit(size).alias(name) for name, size in forest.shape().items()],
            "*",
        )

    sweep_settings = {
        (penalty, value): replace(PRODUCTION_SETTINGS, **{penalty: value})
        for penalty in PENALTIES
        for value in CANDIDATES[penalty]
    }
    results = map_concurrently(
        spark,
        evaluate_settings,
        {settings: settings for settings in sweep_settings.values()},
    )
    return union_all(
        results[settings].select(
            lit(penalty).alias("penalty"), lit(value).alias("value"), "*"
        )
        for (penalty, value), settings in sweep_settings.items()
    )


def imputation_error_propagation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Predict revenue for the holdout days from both actual TVV and forecast TVV.

    The forest is trained on actual TVV, which almost fully determines the label. The difference
    between the two predictions is the error that production incurs by only having a forecast.
    """
    metrics = read_metrics(spark, source_dir)
    holdout_calendar = calendar.held_back()
    arima_models, forest = run_concurrently(
        spark,
        lambda: materialize(
            fit_auto_arima(
                select_tvv_series(metrics, holdout_calendar.forecast_history)
            )
        ),
        lambda: Forest.fit(
            TrainingSet.of(
                materialize(select_feature_rows(metrics, holdout_calendar.training))
            )
        ),
    )
    forecasts = forecast(arima_models, holdout_calendar.lagged.days()).select(
        *PUBLISHER_DAY_KEY, "forecast_value"
    )
    test_df = select_feature_rows(metrics, holdout_calendar.lagged).join(
        forecasts, PUBLISHER_DAY_KEY
    )
    with_actual_tvv = forest.predict(test_df, "with_actual_cad").withColumnRenamed(
        "tvv", "actual_tvv"
    )
    with_forecast_tvv = with_actual_tvv.withColumnRenamed("forecast_value", "tvv")
    return forest.predict(with_forecast_tvv, "with_forecast_cad").select(
        *PUBLISHER_DAY_KEY,
        REVENUE_COLUMN,
        "actual_tvv",
        col("tvv").alias("forecast_tvv"),
        "with_actual_cad",
        "with_forecast_cad",
    )


def lasso_revenue_model(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fit a lasso regression of retained revenue to get sparse, interpretable coefficients.

    Each coefficient is the revenue per standard deviation of its feature, or 0 for features that
    contribute too little. Rows with a null feature are dropped.
    """
    features_df = select_feature_rows(
        read_metrics(spark, source_dir), calendar.training
    )
    numeric_df = features_df.withColumn("date", unix_date("date"))
    return fit_lasso(numeric_df, (*NUMERIC_FEATURES, "date"), REVENUE_COLUMN)


def rate_baseline_evaluation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Evaluate a baseline that multiplies views by the publisher's historical revenue per view.

    Publishers with no history fall back to the pooled rate across all publishers.
    """
    metrics = read_metrics(spark, source_dir)
    holdout_calendar = calendar.held_back()
    publisher_totals = materialize(
        select_feature_rows(metrics, holdout_calendar.training)
        .groupBy(PUBLISHER)
        .agg(
            count("*").alias("days"),
            F.sum(REVENUE_COLUMN).alias("earned"),
            F.sum(col("topsnap_views").cast("double")).alias("views"),
        )
    )
    train_count, pooled_rate = publisher_totals.agg(
        total(col("days")), F.sum("earned") / F.sum("views")
    ).first()
    rate = coalesce(col("earned") / col("views"), lit(pooled_rate))
    predictions = materialize(
        select_feature_rows(metrics, holdout_calendar.lagged)
        .join(publisher_totals, PUBLISHER, "left")
        .select(REVENUE_COLUMN, (rate * col("topsnap_views")).alias(PREDICTION_COLUMN))
    )
    errors = predictions.select(
        F.abs(col(PREDICTION_COLUMN) - col(REVENUE_COLUMN)).alias("error")
    )
    median_error = exact_medians(errors, [], "error").first().median
    mae, *other_metrics = regression_metrics(
        col(PREDICTION_COLUMN), col(REVENUE_COLUMN)
    )
    return predictions.agg(
        lit(train_count).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
        mae,
        lit(median_error).cast("double").alias("median_absolute_error"),
        *other_metrics,
    )


def _split_by_time(
    metrics: DataFrame, calendar: RunCalendar
) -> tuple[DataFrame, DataFrame]:
    holdout_calendar = calendar.held_back()
    full_period = calendar.latest_settled(calendar.training_days + calendar.lag_days)
    features_df = materialize(select_feature_rows(metrics, full_period))
    return features_df.filter(holdout_calendar.training.holds()), features_df.filter(
        holdout_calendar.lagged.holds()
    )


def _evaluate_forest(training_set: TrainingSet, test_df: DataFrame) -> DataFrame:
    return _compute_error_metrics(
        Forest.fit(training_set, PRODUCTION_SETTINGS).predict(test_df), training_set
    )


def _compute_error_metrics(
    predictions: DataFrame, training_set: TrainingSet
) -> DataFrame:
    return evaluate(predictions, training_set).select(
        "train_rows",
        "test_rows",
        col("mean_absolute_error").alias("mae"),
        "rmse",
        "baseline_mae",
    )
