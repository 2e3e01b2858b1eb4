"""Prediction intervals for the report's revenue estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, size, try_divide

from accrue.functions.literals import array_literal
from accrue.operators.ordering import add_running_totals
from accrue.operators.report import lagged_days
from accrue.operators.reshaping import union_all
from accrue.operators.selection import REVENUE_COLUMN, has_audience
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.plans.forests.finalists import production_models
from accrue.plans.forests.studies import imputation_error_propagation
from accrue.runtime import map_concurrently, materialize, run_concurrently
from accrue.sources.schemas import PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics
from accrue.sources.warehouse import Warehouse

ESTIMATE_COLUMN = "estimated_revenue_cad"
# With fewer calibration rows per band, the tail quantiles would depend on only a few rows.
ROWS_PER_BAND = 150


def revenue_estimate_intervals(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
    confidence_level: float = 0.9,
    num_backtests: int = 3,
    num_bands: int = 5,
) -> DataFrame:
    """Estimate revenue with prediction intervals (90% by default) for lagged days with an audience.

    The full estimation is first backtested on several earlier run dates. Quantiles of the ratio of
    actual to estimated revenue then scale the current estimates, as in split conformal prediction
    (Lei, G'Sell, Rinaldo, Tibshirani and Wasserman, 2018). Small estimates are less certain than
    large ones, so quantiles are computed per size band. Coverage applies to days that get paid.
    """
    metrics = read_metrics(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    backtest_calendars = {
        n: calendar.earlier(n * calendar.lag_days) for n in range(1, num_backtests + 1)
    }

    def run_backtest(run_calendar: RunCalendar) -> DataFrame:
        predictions = imputation_error_propagation(spark, source_dir, run_calendar)
        ratio = try_divide(REVENUE_COLUMN, "with_forecast_cad").alias("ratio")
        return predictions.select(
            *PUBLISHER_DAY_KEY, col("with_forecast_cad").alias(ESTIMATE_COLUMN), ratio
        )

    calibration_df, (arima_models, forest) = run_concurrently(
        spark,
        lambda: materialize(
            union_all(
                map_concurrently(spark, run_backtest, backtest_calendars).values()
            )
        ).dropna(),
        lambda: production_models(metrics, calendar, warehouse),
    )
    band = _assign_size_band(
        calibration_df, min(num_bands, max(1, calibration_df.count() // ROWS_PER_BAND))
    )
    ranked_df = _add_rank(calibration_df.withColumn("band", band), ["band"], "ratio")
    tail_rank = floor((col("rank_total") + 1) * (1 - confidence_level) / 2)
    ratio_bounds = (
        ranked_df.filter(
            col("rank").between(tail_rank, col("rank_total") + 1 - tail_rank)
        )
        .groupBy("band")
        .agg(F.min("ratio").alias("low"), F.max("ratio").alias("high"))
    )
    return (
        forest.predict(
            lagged_days(metrics, arima_models, calendar).filter(has_audience()),
            ESTIMATE_COLUMN,
        )
        .withColumn("band", band)
        .join(broadcast(ratio_bounds), "band", "left")
        .select(
            *PUBLISHER_DAY_KEY,
            ESTIMATE_COLUMN,
            (col(ESTIMATE_COLUMN) * col("low")).alias("lower_bound"),
            (col(ESTIMATE_COLUMN) * col("high")).alias("upper_bound"),
        )
    )


def _assign_size_band(calibration_df: DataFrame, num_bands: int) -> Column:
    """Return an estimate's band index, using equal-frequency bins of the calibration estimates."""
    band_index = floor((col("rank") - 1) * num_bands / col("rank_total"))
    band_maxima = (
        _add_rank(calibration_df, [], ESTIMATE_COLUMN)
        .groupBy(band_index)
        .agg(F.max(ESTIMATE_COLUMN))
        .collect()
    )
    boundaries = array_literal(
        [band_max for _, band_max in sorted(band_maxima)[:-1]], "double"
    )
    return size(F.filter(boundaries, lambda boundary: boundary < col(ESTIMATE_COLUMN)))


def _add_rank(df: DataFrame, partition_cols: list[str], order_col: str) -> DataFrame:
    return add_running_totals(
        df, partition_cols, [order_col, *PUBLISHER_DAY_KEY], {"rank": lit(1)}
    )
