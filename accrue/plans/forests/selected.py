"""Train a random forest on a caller-specified label and feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from accrue.operators.evaluation import evaluate
from accrue.operators.forest import PRODUCTION_SETTINGS, Forest, ForestSettings
from accrue.operators.selection import all_positive, select_publisher_days
from accrue.operators.training import TRAINING_FRACTION, TrainingSet, uniform_draw
from accrue.periods import DEFAULT_CALENDAR, Period, RunCalendar
from accrue.runtime import materialize, run_concurrently
from accrue.sources.schemas import AGE_COLUMNS, PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics
from accrue.sources.warehouse import Warehouse

IMPRESSION_FEATURES = (
    "date",
    PUBLISHER,
    "topsnap_views",
    "total_time_viewed",
    *AGE_COLUMNS,
)


def train_test_and_score(
    df: DataFrame,
    label: str,
    columns: Sequence[str],
    keys: Sequence[str],
    warehouse: Warehouse,
    model_name: str,
    settings: ForestSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train and save a forest that predicts ``label`` from the other ``columns``, then score ``df``.

    Rows flagged ``is_labelled`` are assigned a ``split`` of ``train`` or ``test`` by hashing their
    ``keys``; all other rows get ``score``. Test metrics and feature importances are written to
    ``<model_name>_metrics`` and ``<model_name>_importances``.
    """
    is_labelled = col("is_labelled")
    split = (
        when(
            is_labelled & (uniform_draw(keys, settings.seed) <= TRAINING_FRACTION),
            "train",
        )
        .when(is_labelled, "test")
        .otherwise("score")
    )
    df = materialize(df.withColumn("split", split))
    features = [column for column in columns if column != label]
    training_set = TrainingSet.of(df.filter("split = 'train'"), label, features, keys)
    Forest.plan(training_set, settings).save(warehouse, model_name)
    forest = Forest.load(warehouse, model_name)
    test_metrics = evaluate(forest.predict(df.filter("split = 'test'")), training_set)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(f"{model_name}_metrics", test_metrics),
        lambda: warehouse.replace(
            f"{model_name}_importances", forest.feature_importance()
        ),
    )
    return forest.predict(df)


def selected_columns_forest(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
    label: str = "sold_impressions",
    columns: Sequence[str] = IMPRESSION_FEATURES,
) -> DataFrame:
    """Predict another late-arriving metric (default: sold impressions) for recent days with views.

    The forest is trained on settled days with a positive label and is saved as
    ``<label>_forest``.
    """
    recent_period = Period(calendar.training.first, calendar.lagged.last)
    recent_df = select_publisher_days(
        read_metrics(spark, source_dir), recent_period, all_positive("topsnap_views")
    )
    is_labelled = coalesce(calendar.settled.holds() & all_positive(label), lit(False))
    scored_df = train_test_and_score(
        recent_df.withColumn("is_labelled", is_labelled),
        label,
        columns,
        PUBLISHER_DAY_KEY,
        Warehouse(spark, output_dir),
        f"{label}_forest",
    )
    return scored_df.select(
        *PUBLISHER_DAY_KEY, label, "is_labelled", "split", f"predicted_{label}"
    )
