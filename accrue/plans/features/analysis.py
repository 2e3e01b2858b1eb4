"""Feature analysis: correlation with revenue, distributions and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, posexplode, unix_date

from accrue.functions.statistics import correlation
from accrue.operators.encoding import NUMERIC_FEATURES
from accrue.operators.evaluation import distribution_shift
from accrue.operators.reshaping import (
    aggregate_by_case,
    unpivot_cases,
    fill_missing_cases,
)
from accrue.operators.selection import REVENUE_COLUMN, select_usable_days
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import AGE_COLUMNS, PUBLISHER
from accrue.sources.tables import read_metrics

CANDIDATE_FEATURES = (
    "date",
    "topsnap_views",
    "sold_impressions",
    "total_time_viewed",
    *AGE_COLUMNS,
    "tvv",
    "mature_audience",
)
HEAVY_TAILED_FEATURES = (
    "topsnap_views",
    "demo_age_25_to_34",
    "total_time_viewed",
    "tvv",
)


def feature_correlation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each candidate feature's correlation with retained revenue across all publishers.

    Intended for feature selection. Each correlation uses the training rows where the feature is
    non-null, counted in ``pairs``. It is null if either variable has zero variance.
    """
    usable_df = select_usable_days(read_metrics(spark, source_dir), calendar.training)
    numeric_df = usable_df.withColumn("date", unix_date("date"))
    correlations = _compute_correlations(
        numeric_df, CANDIDATE_FEATURES, by=[], min_pairs=2
    )
    return fill_missing_cases(
        correlations, "feature", CANDIDATE_FEATURES, counts=["pairs"]
    )


def publisher_feature_correlation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each feature's correlation with revenue per publisher, to control for size.

    In pooled data, publisher size is a confounder that makes every count correlate with revenue. A
    publisher needs at least three days with a non-null feature value to get a correlation.
    """
    usable_df = select_usable_days(read_metrics(spark, source_dir), calendar.training)
    return _compute_correlations(
        usable_df.repartition(PUBLISHER), NUMERIC_FEATURES, by=[PUBLISHER], min_pairs=3
    )


def feature_drift(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Measure label and feature drift between the previous and current training windows.

    ``ks_distance`` ranges from 0 (identical distributions) to 1 (no overlap). A large value
    indicates that a forest trained on the previous window needs retraining.
    """
    both_windows = calendar.latest_settled(2 * calendar.training_days)
    usable_df = select_usable_days(read_metrics(spark, source_dir), both_windows)
    return distribution_shift(
        usable_df, (REVENUE_COLUMN, *NUMERIC_FEATURES), calendar.training.holds()
    )


def approx_feature_bins(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    num_bins: int = 32,
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each heavy-tailed feature.

    Equal-width binning would put nearly all training rows in the first bin. Boundaries come from
    quantile sketches and are within 0.05% of their true rank.
    """
    quantiles = [i / num_bins for i in range(1, num_bins)]
    aggregates = {
        feature: [
            count(feature).alias("value_count"),
            percentile_approx(col(feature).cast("double"), quantiles, 2000).alias(
                "boundaries"
            ),
        ]
        for feature in HEAVY_TAILED_FEATURES
    }
    usable_df = select_usable_days(read_metrics(spark, source_dir), calendar.training)
    return (
        aggregate_by_case(usable_df, "feature", aggregates)
        .select(
            "feature", "value_count", posexplode("boundaries").alias("at", "boundary")
        )
        .select("feature", (col("at") + 1).alias("cut"), "value_count", "boundary")
    )


def _compute_correlations(
    df: DataFrame, features: Sequence[str], by: Sequence[str], min_pairs: int
) -> DataFrame:
    long_df = unpivot_cases(
        df, "feature", {name: col(name) for name in features}, [*by, REVENUE_COLUMN]
    )
    return long_df.groupBy(*by, "feature").agg(
        count("value").alias("pairs"),
        correlation(col("value"), col(REVENUE_COLUMN), min_pairs).alias("correlation"),
    )
