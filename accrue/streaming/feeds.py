"""Helpers for processing and deduplicating micro-batches of an update feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from accrue.operators.versions import collect_distinct_dates
from accrue.sources.warehouse import Warehouse

RECEIVED_DATE = "received_date"


def run_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    apply_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> None:
    """Call ``apply_batch`` on each micro-batch of ``stream_df`` to update ``table_name``."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: apply_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.root}/{table_name}/_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_new_updates(
    batch_df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Return the deduplicated updates not yet in ``table_name``, with ``received_date`` added.

    Duplicates of an update share the same ``received_at``, so the anti join only needs to scan the
    partitions for the batch's received dates.
    """
    dated_df = batch_df.withColumn(RECEIVED_DATE, col("received_at").cast("date"))
    deduplicated_df = dated_df.distinct()
    if not warehouse.exists(table_name):
        return deduplicated_df
    existing_df = warehouse.read(
        table_name, collect_distinct_dates(dated_df, RECEIVED_DATE)
    )
    return deduplicated_df.join(
        existing_df.select("update_id"), "update_id", "left_anti"
    )
