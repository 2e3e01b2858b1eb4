"""Match the platform's revenue with the payer's proceeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from accrue.functions.measures import retained_revenue
from accrue.operators.lookups import convert_proceeds
from accrue.operators.selection import REVENUE_COLUMN
from accrue.operators.upserts import UpsertTable
from accrue.operators.versions import VERSION_COLUMNS, filter_valid_keys
from accrue.sources.schemas import (
    EXCHANGE_RATES,
    METRIC_UPDATES,
    PUBLISHER,
    PUBLISHER_DAY_KEY,
    SHARE_UPDATES,
)
from accrue.sources.tables import read_stream, read_table
from accrue.sources.warehouse import Warehouse
from accrue.streaming.feeds import run_foreach_batch

MATCHES_TABLE = "proceeds_matches"


def stream_proceeds_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert both streams' latest updates into one row per publisher-day, in any arrival order.

    A stream-stream join would emit every pair of updates for a key. Unioning the streams and taking
    the max of each side stores a single row instead.
    """
    warehouse = Warehouse(spark, output_dir)
    rates = read_table(spark, source_dir, EXCHANGE_RATES)
    metrics = read_stream(spark, source_dir, METRIC_UPDATES).select(
        *PUBLISHER_DAY_KEY, struct(*VERSION_COLUMNS, "revenue_cad").alias("metrics")
    )
    proceeds = read_stream(spark, source_dir, SHARE_UPDATES).select(
        col("page_name").alias(PUBLISHER),
        "date",
        struct(*VERSION_COLUMNS, "net_proceeds").alias("proceeds"),
    )

    updates = filter_valid_keys(
        metrics.unionByName(proceeds, allowMissingColumns=True), PUBLISHER_DAY_KEY
    )
    run_foreach_batch(
        updates,
        warehouse,
        MATCHES_TABLE,
        UpsertTable(warehouse, MATCHES_TABLE, _get_latest_per_side).add,
        trigger_interval,
    )
    return read_matches(warehouse, rates)


def read_matches(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Read the current matches with proceeds in CAD. Safe to call while the stream is running."""
    status = (
        when(isnull("proceeds"), "metrics_only")
        .when(isnull("metrics"), "proceeds_only")
        .otherwise("matched")
    )
    return (
        UpsertTable(warehouse, MATCHES_TABLE, _get_latest_per_side)
        .read()
        .withColumn("net_proceeds", col("proceeds.net_proceeds"))
        .transform(convert_proceeds, rates)
        .select(
            *PUBLISHER_DAY_KEY,
            status.alias("status"),
            col("metrics.update_id").alias("metric_update_id"),
            col("proceeds.update_id").alias("share_update_id"),
            retained_revenue(col("metrics.revenue_cad")).alias(REVENUE_COLUMN),
            "net_proceeds_cad",
        )
    )


def _get_latest_per_side(sides: DataFrame) -> DataFrame:
    latest_exprs = [F.max(side).alias(side) for side in ("metrics", "proceeds")]
    return sides.groupBy(*PUBLISHER_DAY_KEY).agg(*latest_exprs)
