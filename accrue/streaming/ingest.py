"""Ingest the metric updates stream into the warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit, when

from accrue.operators.versions import filter_valid_keys, filter_missing_keys
from accrue.runtime import run_concurrently
from accrue.sources.schemas import METRIC_UPDATES, PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.tables import read_stream
from accrue.sources.warehouse import Warehouse
from accrue.streaming.feeds import RECEIVED_DATE, run_foreach_batch, filter_new_updates

LANDED_UPDATES_TABLE = "landed_updates"
QUARANTINE_TABLE = "quarantined_updates"
WATERMARK_DELAY = timedelta(hours=1)


def stream_update_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append deduplicated updates, partitioned by received date, and return daily ingest counts.

    Updates with a missing publisher-day key are quarantined with a rejection reason.
    """
    warehouse = Warehouse(spark, output_dir)

    def append_new_updates(table_name: str, updates: DataFrame) -> None:
        warehouse.append(
            table_name,
            filter_new_updates(updates, warehouse, table_name),
            RECEIVED_DATE,
        )

    def ingest_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_new_updates(
                LANDED_UPDATES_TABLE, filter_valid_keys(batch_df, PUBLISHER_DAY_KEY)
            ),
            lambda: append_new_updates(
                QUARANTINE_TABLE, filter_missing_keys(batch_df, PUBLISHER_DAY_KEY)
            ),
        )

    run_foreach_batch(
        read_stream(spark, source_dir, METRIC_UPDATES),
        warehouse,
        LANDED_UPDATES_TABLE,
        ingest_batch,
        trigger_interval,
    )

    is_accepted = isnull("reason")
    is_delayed = col("received_at") > col("reported_at") + lit(WATERMARK_DELAY)
    return (
        warehouse.read(LANDED_UPDATES_TABLE)
        .unionByName(warehouse.read(QUARANTINE_TABLE), allowMissingColumns=True)
        .groupBy(RECEIVED_DATE)
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
            count_if(is_accepted & is_delayed).alias("delayed"),
            count_distinct(when(is_accepted, col(PUBLISHER))).alias("publishers"),
        )
    )
