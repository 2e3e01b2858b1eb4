"""Diagnostics for whether TVV is stable and regular enough to forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    log,
    median,
    percentile_approx,
    regr_slope,
    size,
    stddev_samp,
    trunc,
    unix_date,
    when,
)

from accrue.functions.statistics import (
    correlation,
    differences,
    differencing_order,
    kpss_statistic,
    has_multiple_values,
)
from accrue.operators.day_effects import estimate_day_effects
from accrue.operators.reshaping import unpivot_cases
from accrue.operators.selection import (
    all_positive,
    select_tvv_points,
    select_tvv_series,
)
from accrue.operators.series import (
    TVV_SERIES,
    distinct_by_series,
    collect_ordered_values,
)
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics

AUTOCORRELATION_LAGS = (1, 2, 3, 7, 14, 28, 91)
TRACKED_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
IMPUTATION_LIMIT = 0.05


def tvv_stationarity(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run KPSS tests on each publisher's series and its differences to pick a differencing order.

    A statistic above 0.463 rejects level stationarity. It is null for constant series and those
    with fewer than ten values, which are treated as stationary. Gaps between points are ignored.
    """
    values = col("values")
    return (
        select_tvv_points(read_metrics(spark, source_dir), calendar.settled)
        .groupBy(PUBLISHER)
        .agg(collect_ordered_values(col("tvv")).alias("values"))
        .withColumn("points", size(values).cast("long"))
        .withColumns(
            {
                "kpss_level": kpss_statistic(values),
                "kpss_diff": kpss_statistic(differences(values)),
            }
        )
        .withColumn("d", differencing_order(col("kpss_level"), col("kpss_diff")))
        .drop("values")
    )


def tvv_autocorrelation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute autocorrelation per publisher and lag, pairing points exactly that many days apart.

    High values at short lags make forecasting worthwhile. Peaks at 7 or 91 days indicate weekly or
    quarterly seasonality.
    """
    points = select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
    lagged_values = {lag: TVV_SERIES.days_earlier(lag) for lag in AUTOCORRELATION_LAGS}
    return (
        unpivot_cases(points, "lag_days", lagged_values, [PUBLISHER, "tvv"])
        .groupBy(PUBLISHER, "lag_days")
        .agg(
            count("value").alias("pairs"),
            correlation(col("value"), col("tvv"), min_pairs=3).alias("correlation"),
        )
    )


def tvv_trend_profile(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize the level, standard deviation and daily slope of TVV per publisher and quarter.

    A small standard deviation and slope make TVV suitable for forecasting. Both are null for a
    calendar quarter with a single point.
    """

    def zero_if_constant(statistic: Column) -> Column:
        return when(has_multiple_values(col("tvv")), statistic).when(
            count("*") > 1, 0.0
        )

    return (
        select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
        .groupBy(PUBLISHER, trunc("date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("points"),
            avg("tvv").alias("mean_tvv"),
            median("tvv").alias("median_tvv"),
            zero_if_constant(stddev_samp("tvv")).alias("stddev_tvv"),
            zero_if_constant(regr_slope("tvv", unix_date("date"))).alias(
                "slope_per_day"
            ),
        )
    )


def market_day_effects(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute a daily platform-wide TVV index that controls for changes in the publisher mix.

    Log TVV is modelled with two-way fixed effects for publisher and date. An index of 1.1 means
    that publishers earned 10% more per view that day than they usually do.
    """
    points = select_tvv_points(read_metrics(spark, source_dir), calendar.settled)
    effects = estimate_day_effects(points.withColumn("tvv", log("tvv")))
    return effects.select("date", "points", exp("effect").alias("market_index"))


def approx_tvv_quantiles(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute approximate monthly TVV quantiles across publishers using bounded-size sketches."""
    approx_quantiles = percentile_approx(
        "tvv", list(TRACKED_QUANTILES.values()), accuracy=2000
    )
    return (
        select_tvv_series(read_metrics(spark, source_dir), calendar.settled)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(count("*").alias("points"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(TRACKED_QUANTILES)}
        )
        .drop("quantiles")
    )


def imputation_share(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    limit: float = IMPUTATION_LIMIT,
) -> DataFrame:
    """Check the share of imputed (forecast) days in each publisher's recent series against ``limit``.

    A heavily imputed series gives the forest little observed data to rely on. Observed days are
    training days with views and non-null revenue.
    """
    flags = {
        "is_observed": calendar.training.holds() & col("revenue_cad").isNotNull(),
        "is_point": calendar.forecast_history.holds() & all_positive("revenue_cad"),
    }
    is_observed, is_point = map(col, flags)
    flagged_df = (
        read_metrics(spark, source_dir)
        .filter(all_positive("topsnap_views"))
        .withColumns(flags)
    )
    imputed_days = when(bool_or(is_point), calendar.lag_days).otherwise(0)
    imputed_share = col("imputed_days") / (col("observed_days") + col("imputed_days"))
    return (
        distinct_by_series(
            flagged_df.filter(is_observed | is_point).select(*PUBLISHER_DAY_KEY, *flags)
        )
        .groupBy(PUBLISHER)
        .agg(
            count_if(is_observed).alias("observed_days"),
            imputed_days.cast("long").alias("imputed_days"),
        )
        .withColumns(
            {"imputed_share": imputed_share, "within_limit": imputed_share <= limit}
        )
    )
