"""MLlib regressors to compare against the random forest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from accrue.functions.statistics import mean_squared_error, has_multiple_values
from accrue.operators.forest import PREDICTION_COLUMN
from accrue.operators.training import DEFAULT_SEED, TrainingSet
from accrue.runtime import materialize

_VALIDATION_FOLDS = 5
# Early stopping: each boosting stage must reduce the validation error by more than this fraction.
_MIN_IMPROVEMENT = 0.005


def build_candidate_estimators(seed: int = DEFAULT_SEED) -> dict[str, Estimator]:
    """Return unfitted regressors keyed by model family. The GBT settings apply to one stage."""
    return {
        "linear": LinearRegression(regParam=1e-6, solver="normal"),
        "single_tree": DecisionTreeRegressor(maxDepth=10, maxBins=128, seed=seed),
        "boosted_trees": GBTRegressor(
            maxIter=20, maxDepth=5, stepSize=0.3, maxBins=128, seed=seed
        ),
    }


def fit_and_predict(
    estimator: Estimator, training_set: TrainingSet, df: DataFrame
) -> DataFrame:
    """Train an MLlib regressor on the same features as the forest and add predictions to ``df``."""
    scored_df = df.withColumn(PREDICTION_COLUMN, lit(0.0))
    if training_set.size == 0:
        return scored_df
    train_df = training_set.rows.withColumn("features", array_to_vector(col("inputs")))
    is_boosted = isinstance(estimator, GBTRegressor)
    features = array_to_vector(training_set.encoding.numbers())
    scored_df = training_set.encoding.with_lookups(scored_df).withColumn(
        "features", features
    )
    for model in (
        _fit_boosting_stages(estimator, train_df)
        if is_boosted
        else [estimator.fit(train_df)]
    ):
        total_prediction = col(PREDICTION_COLUMN) + col("prediction")
        scored_df = (
            model.transform(scored_df)
            .withColumn(PREDICTION_COLUMN, total_prediction)
            .drop("prediction")
        )
    return scored_df.select(*df.columns, PREDICTION_COLUMN)


def _fit_boosting_stages(estimator: Estimator, train_df: DataFrame) -> Iterator[Model]:
    """Yield models fitted to the previous stages' residuals until validation MAE stops improving.

    MLlib's built-in early stopping quits at the first tree that happens not to help. A final stage
    trains on all rows, so the validation rows still contribute to the model.
    """
    is_validation = col("row_key") % _VALIDATION_FOLDS == 0
    residual = (col("label") - col("prediction")).alias("label")
    has_both_splits = train_df.select(is_validation).distinct().count() == 2
    best_mae = float("inf")
    while has_both_splits:
        model = estimator.fit(train_df.filter(~is_validation))
        residuals_df = materialize(
            model.transform(train_df).select("row_key", "features", residual)
        )
        mae = residuals_df.filter(is_validation).agg(avg(F.abs("label"))).first()[0]
        if mae >= best_mae * (1 - _MIN_IMPROVEMENT):
            break
        train_df, best_mae = residuals_df, mae
        yield model
    yield estimator.fit(train_df)


def fit_lasso(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a lasso regression on standardised features, dropping rows with missing values.

    Returns one row per ``term`` with its ``coefficient``. Every row also includes ``fitted_rows``
    and the ``objective``: half the mean squared error plus the L1 penalty.
    """
    complete_df = materialize(df.select(*feature_columns, label_column).dropna())
    moments = complete_df.agg(
        *[
            struct(
                avg(name), when(has_multiple_values(col(name)), stddev_pop(name))
            ).alias(name)
            for name in complete_df.columns
        ]
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_columns, moments)
    ]
    label_mean, label_stddev = moments[label_column]
    intercept, weights = label_mean or 0.0, [0.0] * len(feature_columns)
    if label_stddev and any(stddev for _, stddev in moments[:-1]):
        lasso = LinearRegression(
            labelCol=label_column,
            regParam=penalty,
            elasticNetParam=1.0,
            tol=1e-15,
            maxIter=10_000,
        )
        model = lasso.fit(
            complete_df.withColumn("features", array_to_vector(array(*standardised)))
        )
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()

    prediction = sum(
        (value * weight for value, weight in zip(standardised, weights)), lit(intercept)
    )
    objective = mean_squared_error(prediction, col(label_column)) / 2 + penalty * sum(
        map(abs, weights)
    )
    terms = [
        struct(lit(term).alias("term"), lit(coefficient).alias("coefficient"))
        for term, coefficient in (
            *zip(feature_columns, weights),
            ("intercept", intercept),
        )
    ]
    summary_df = complete_df.agg(
        count("*").alias("fitted_rows"), objective.alias("objective")
    )
    return summary_df.select(inline(array(*terms)), "*")
