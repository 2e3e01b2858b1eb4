"""Streaming aggregation of platform-wide daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from accrue.functions.literals import date_in
from accrue.functions.measures import retained_revenue, unit_rate
from accrue.functions.statistics import total
from accrue.operators.selection import is_paid
from accrue.operators.upserts import UpsertTable
from accrue.operators.versions import (
    VERSION_COLUMNS,
    filter_valid_keys,
    get_latest_versions,
)
from accrue.sources.schemas import METRIC_UPDATES, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_stream
from accrue.sources.warehouse import Warehouse
from accrue.streaming.feeds import run_foreach_batch

TOTALS_TABLE = "daily_totals"
CONTRIBUTIONS_TABLE = "daily_total_contributions"


def stream_daily_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain daily views, retained revenue and TVV from each publisher's latest update.

    Updates are cumulative, so a newer update replaces the previous one instead of adding to it.
    ``paid_tvv`` covers only publishers with positive views and revenue.
    """
    warehouse = Warehouse(spark, output_dir)
    updates = filter_valid_keys(
        read_stream(spark, source_dir, METRIC_UPDATES), PUBLISHER_DAY_KEY
    )
    contributions = UpsertTable(
        warehouse,
        CONTRIBUTIONS_TABLE,
        lambda df: get_latest_versions(df, PUBLISHER_DAY_KEY),
    )

    def update_totals(batch_df: DataFrame) -> None:
        affected_dates = contributions.add(batch_df)
        totals = _aggregate_daily_totals(contributions.read(affected_dates))
        if warehouse.exists(TOTALS_TABLE):
            totals = totals.unionByName(
                warehouse.read(TOTALS_TABLE).filter(~date_in(affected_dates))
            )
        warehouse.replace(TOTALS_TABLE, totals)

    metrics = updates.select(
        *PUBLISHER_DAY_KEY, *VERSION_COLUMNS, "topsnap_views", "revenue_cad"
    )
    run_foreach_batch(metrics, warehouse, TOTALS_TABLE, update_totals, trigger_interval)
    return warehouse.read(TOTALS_TABLE)


def _aggregate_daily_totals(contributions: DataFrame) -> DataFrame:
    views = col("topsnap_views")
    revenue = retained_revenue(col("revenue_cad"))
    paid_tvv = unit_rate(F.sum(when(is_paid(), revenue)), F.sum(when(is_paid(), views)))
    return contributions.groupBy("date").agg(
        count("*").alias("publishers"),
        count_if(is_paid()).alias("paid_publishers"),
        total(views).alias("views"),
        total(revenue).alias("retained_revenue_cad"),
        paid_tvv.alias("paid_tvv"),
    )
