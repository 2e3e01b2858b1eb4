"""Estimate revenue from streaming audience metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from accrue.functions.blending import choose_estimate
from accrue.functions.measures import apply_split, rate_to_amount, retained_revenue
from accrue.operators.arima import forecast_for_rows
from accrue.operators.forest import Forest
from accrue.operators.lookups import join_profile
from accrue.operators.selection import (
    has_audience,
    lacks_revenue,
    select_tvv_points,
    with_measures,
)
from accrue.operators.simple_forecasts import get_last_points
from accrue.operators.skew import salted_join
from accrue.operators.upserts import UpsertTable
from accrue.operators.versions import (
    VERSION_COLUMNS,
    filter_valid_keys,
    get_latest_versions,
)
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.plans.forests.finalists import (
    PRODUCTION_MODELS,
    foreign_models,
    load_production_models,
    store_production_models,
)
from accrue.runtime import materialize
from accrue.sources.origins import StaleOutputError
from accrue.sources.schemas import (
    METRIC_UPDATES,
    PUBLISHER,
    PUBLISHER_DAY_KEY,
    PUBLISHER_PROFILE,
)
from accrue.sources.tables import read_stream, read_metrics, read_table
from accrue.sources.warehouse import Warehouse
from accrue.streaming.feeds import RECEIVED_DATE, run_foreach_batch, filter_new_updates

ESTIMATES_TABLE = "live_estimates"
SCORED_UPDATES_TABLE = "scored_updates"


def stream_revenue_estimates(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain revenue per publisher-day, using last settled TVV times views until actuals arrive.

    Rates and splits are read when the job starts. If reported revenue is retracted, the row reverts
    to an estimate.
    """
    warehouse = Warehouse(spark, output_dir)
    stream_df = filter_valid_keys(
        read_stream(spark, source_dir, METRIC_UPDATES), PUBLISHER_DAY_KEY
    )
    last_tvv_df = materialize(
        get_last_points(
            select_tvv_points(read_metrics(spark, source_dir), calendar.settled)
        )
    )
    profile_df = read_table(spark, source_dir, PUBLISHER_PROFILE)

    views = col("topsnap_views")
    predicted_revenue = when(views > 0, rate_to_amount(col("last_value"), views))
    revenue = choose_estimate(
        lacks_revenue(), predicted_revenue, retained_revenue(col("revenue_cad"))
    )

    def estimate_revenue(versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_versions(versions_df, PUBLISHER_DAY_KEY).join(
            last_tvv_df, PUBLISHER, "left"
        )
        return join_profile(latest_df, profile_df).select(
            *versions_df.columns,
            lacks_revenue().alias("is_estimated"),
            revenue.alias("estimated_revenue_cad"),
            apply_split(revenue, col("general_show_split")).alias(
                "estimated_net_proceeds_cad"
            ),
        )

    estimates_table = live_estimates(warehouse)
    updates_df = stream_df.select(
        *PUBLISHER_DAY_KEY, *VERSION_COLUMNS, views, "revenue_cad"
    )
    run_foreach_batch(
        updates_df,
        warehouse,
        ESTIMATES_TABLE,
        lambda batch_df: estimates_table.add(estimate_revenue(batch_df)),
        trigger_interval,
    )
    return estimates_table.read().drop("reported_at", "revenue_cad")


def live_estimates(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of ``stream_revenue_estimates``, readable while the stream runs."""
    return UpsertTable(
        warehouse,
        ESTIMATES_TABLE,
        lambda df: get_latest_versions(df, PUBLISHER_DAY_KEY),
    )


def score_updates(
    updates_df: DataFrame, models_df: DataFrame, forest: Forest
) -> DataFrame:
    """Add ``forecast_tvv`` and ``predicted_revenue_cad`` to updates for publishers with a model.

    Each publisher-day is forecast and encoded once. A salted join spreads its updates across tasks
    according to their count to mitigate skew.
    """
    encoding = forest.encoding
    forecasts_df = encoding.with_lookups(
        forecast_for_rows(models_df, updates_df)
    ).select(
        *PUBLISHER_DAY_KEY, *encoding.lookup_columns, col("forecast_value").alias("tvv")
    )
    features_df = salted_join(
        with_measures(updates_df).drop("tvv"),
        forecasts_df,
        PUBLISHER_DAY_KEY,
        "update_id",
    )
    scored_df = forest.predict_from(
        features_df, encoding.numbers(), "predicted_revenue_cad"
    )
    return scored_df.withColumnRenamed("tvv", "forecast_tvv").drop(
        *encoding.lookup_columns
    )


def stream_forest_scoring(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score each update with an audience but no revenue exactly once, using the stored models.

    The models are fitted first if they are missing from ``output_dir``. Raises ``StaleOutputError``
    before reading any updates if the stored models were fitted for a different run date or on
    different metrics, or if the output was last scored for a later run date. Continuing in those
    cases could skip updates permanently.
    """
    metrics = read_metrics(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    stream_df = filter_valid_keys(
        read_stream(spark, source_dir, METRIC_UPDATES), PUBLISHER_DAY_KEY
    )
    run_date = calendar.run_date.isoformat()
    if stale_models := foreign_models(metrics, calendar, warehouse):
        raise StaleOutputError(
            f"refit {' and '.join(stale_models)} for these metrics and {run_date}"
        )
    if warehouse.properties(SCORED_UPDATES_TABLE).get("run_date", run_date) > run_date:
        raise StaleOutputError(
            f"{SCORED_UPDATES_TABLE} was written for a run after {run_date}"
        )
    if not all(map(warehouse.exists, PRODUCTION_MODELS)):
        store_production_models(metrics, calendar, warehouse)
    models_df, forest = load_production_models(warehouse)
    output_columns = [
        "update_id",
        *PUBLISHER_DAY_KEY,
        "topsnap_views",
        "forecast_tvv",
        "predicted_revenue_cad",
    ]

    def score_batch(batch_df: DataFrame) -> None:
        scored_df = score_updates(
            filter_new_updates(batch_df, warehouse, SCORED_UPDATES_TABLE),
            models_df,
            forest,
        )
        output_df = scored_df.select(*output_columns, RECEIVED_DATE)
        warehouse.append(
            SCORED_UPDATES_TABLE, output_df, RECEIVED_DATE, {"run_date": run_date}
        )

    pending_df = stream_df.filter(
        calendar.unsettled.holds() & has_audience() & lacks_revenue()
    )
    run_foreach_batch(
        pending_df, warehouse, SCORED_UPDATES_TABLE, score_batch, trigger_interval
    )
    return warehouse.read(SCORED_UPDATES_TABLE).select(*output_columns)
