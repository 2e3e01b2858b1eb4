"""Backtests that compare past estimates with the actual revenue received later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from accrue.functions.literals import date_in
from accrue.functions.measures import rate_to_amount, retained_revenue, unit_rate
from accrue.functions.statistics import mean_absolute_error, root_mean_squared_error
from accrue.operators.forest import PREDICTION_COLUMN
from accrue.operators.report import lagged_days
from accrue.operators.reshaping import aggregate_by_case
from accrue.operators.selection import has_audience, is_paid, all_positive
from accrue.operators.versions import (
    VERSION_COLUMNS,
    collect_distinct_dates,
    filter_valid_keys,
    build_state_history,
    get_latest_versions,
)
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.plans.forests.finalists import production_models
from accrue.sources.schemas import METRIC_UPDATES, PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_metrics, read_table
from accrue.sources.warehouse import Warehouse


def estimator_comparison(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare lagged-day errors of the forest, forecast TVV times views, and last TVV times views.

    This shows whether the forest outperforms the simpler baselines. The feed only supplies the
    final actual revenue, so none of it leaks into the estimates. Days never paid are excluded.
    """
    metrics = read_metrics(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    updates = read_table(spark, source_dir, METRIC_UPDATES).filter(
        calendar.lagged.holds()
    )
    actuals = (
        get_latest_versions(
            updates.select(*PUBLISHER_DAY_KEY, *VERSION_COLUMNS, "revenue_cad"),
            PUBLISHER_DAY_KEY,
        )
        .filter(all_positive("revenue_cad"))
        .select(*PUBLISHER_DAY_KEY, retained_revenue(col("revenue_cad")).alias("truth"))
    )
    arima_models, forest = production_models(metrics, calendar, warehouse)
    test_df = (
        lagged_days(metrics, arima_models, calendar)
        .filter(has_audience())
        .join(actuals, PUBLISHER_DAY_KEY)
    )

    views = col("topsnap_views")
    actual = col("truth")
    estimates = {
        "forest": col(PREDICTION_COLUMN),
        "direct": rate_to_amount(col("tvv"), views),
        "last_value": rate_to_amount(col("last_value"), views),
    }
    aggregations = {
        estimator: [
            count("*").alias("scored_rows"),
            avg(actual).alias("mean_truth"),
            mean_absolute_error(estimate, actual).alias("mae"),
            root_mean_squared_error(estimate, actual).alias("rmse"),
        ]
        for estimator, estimate in estimates.items()
    }
    return aggregate_by_case(forest.predict(test_df), "estimator", aggregations)


def estimate_replay(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    runs: int = 30,
) -> DataFrame:
    """Replay daily runs of the direct formula using point-in-time data as of each run's morning.

    Each run estimates its lagged days from the TVV of the publisher's latest paid day before them,
    the ``basis_date``. Each state is exploded only across the runs that can use it, not all runs.
    """
    updates = filter_valid_keys(
        read_table(spark, source_dir, METRIC_UPDATES), PUBLISHER_DAY_KEY
    )
    history = _select_replay_history(read_metrics(spark, source_dir), updates, calendar)
    versions = updates.unionByName(history, allowMissingColumns=True)
    next_run = datediff(col("received_at").cast("date"), lit(calendar.run_date)) + 1
    first_seen = coalesce(next_run, lit(0))
    states = build_state_history(
        versions, ["topsnap_views", "revenue_cad"], first_seen, runs
    )

    views = col("topsnap_views")
    run_index = col("run")
    first_lagged_run = datediff("date", lit(calendar.run_date)) + 1
    first_settled_run = first_lagged_run + calendar.lag_days

    # Once a paid day has settled and stopped changing, it supersedes all earlier days as a basis.
    latest_first_window = Window.partitionBy(PUBLISHER).orderBy(desc("date"), "since")
    stable_basis_from = when(
        is_paid() & (col("until") == runs), greatest("since", first_settled_run)
    )
    superseded_from = F.min(stable_basis_from).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_range = {
        "since": greatest("since", first_lagged_run),
        "until": least(
            "until", when(is_paid(), superseded_from).otherwise(first_settled_run)
        ),
    }

    tvv = unit_rate(retained_revenue(col("revenue_cad")), views)
    basis = F.max(
        when(run_index >= first_settled_run, struct("date", tvv.alias("tvv")))
    )
    return (
        states.filter(views > 0)
        .withColumns(effective_range)
        .filter(col("since") < col("until"))
        .withColumn("run", explode(sequence("since", col("until") - 1)))
        .withColumn("basis", basis.over(Window.partitionBy(PUBLISHER, "run")))
        .filter(run_index < first_settled_run)
        .select(
            date_add(lit(calendar.run_date), run_index).alias("run_date"),
            *PUBLISHER_DAY_KEY,
            views.alias("known_views"),
            col("basis.date").alias("basis_date"),
            rate_to_amount(col("basis.tvv"), views).alias("estimated_revenue_cad"),
            retained_revenue(col("final.revenue_cad")).alias("final_revenue_cad"),
        )
    )


def _select_replay_history(
    metrics: DataFrame, updates: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Prune settled dates with no updates to each publisher's last paid day, the only one needed."""
    columns = ["date", "topsnap_views", "revenue_cad"]
    is_final = calendar.settled.holds() & ~date_in(collect_distinct_dates(updates))
    last_paid_df = (
        metrics.filter(is_final & is_paid())
        .groupBy(PUBLISHER)
        .agg(*[max_by(name, "date").alias(name) for name in columns])
    )
    return metrics.filter(~is_final).select(PUBLISHER, *columns).union(last_paid_df)
