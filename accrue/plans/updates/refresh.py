"""Refresh stored tables and the revenue report from the update feeds."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from accrue.functions.literals import date_in, timestamp_ntz_literal
from accrue.operators.lookups import convert_proceeds
from accrue.operators.selection import REVENUE_COLUMN, has_audience, with_measures
from accrue.operators.upserts import (
    UpsertTable,
    materialize_source_as_of,
    prepare_source_table,
)
from accrue.operators.versions import (
    apply_updates,
    collect_distinct_dates,
    extract_to_versions,
    filter_valid_keys,
    filter_missing_keys,
    update_versions,
)
from accrue.periods import ALL_DAYS, DEFAULT_CALENDAR, RunCalendar
from accrue.plans.forests.finalists import store_production_models
from accrue.plans.reports.revenue import REPORT, publish_report
from accrue.runtime import map_concurrently, run_concurrently
from accrue.sources.origins import fingerprint
from accrue.sources.schemas import (
    DAILY_METRICS,
    EXCHANGE_RATES,
    METRIC_UPDATES,
    PAGE_DAY_KEY,
    PUBLISHER,
    PUBLISHER_DAY_KEY,
    REVENUE_SHARE,
    SHARE_UPDATES,
)
from accrue.sources.tables import ReportSources, read_metrics, read_table
from accrue.sources.warehouse import Warehouse

UNKEYED_UPDATES_TABLE = "unkeyed_metric_updates"
DAILY_PROCEEDS_TABLE = "daily_proceeds"


def merge_metric_updates(
    table: UpsertTable, updates_df: DataFrame, batches: int
) -> None:
    """Upsert a feed into the stored metrics, batched by equal ``received_at`` intervals.

    Each batch records the next batch index in the table properties. A rerun over the same feed
    resumes from that index, so it is a no-op once all batches are committed.
    """
    # Observe the min and max arrival times during the fingerprint scan.
    received_at = col("received_at")
    observation = Observation()
    arrivals_df = updates_df.select("update_id", received_at).observe(
        observation, F.min(received_at).alias("first"), F.max(received_at).alias("last")
    )
    plan_id = f"{batches} batches of {fingerprint(arrivals_df)}"
    min_ts = observation.get["first"]
    max_ts = observation.get["last"]
    if min_ts is None:
        return
    batch_starts = [min_ts + (max_ts - min_ts) * i / batches for i in range(batches)]
    properties = table.warehouse.properties(table.name)
    for i in range(
        properties["next_batch"] if properties.get("plan") == plan_id else 0, batches
    ):
        batch_df = updates_df.filter(
            received_at >= timestamp_ntz_literal(batch_starts[i])
        )
        if i + 1 < batches:
            batch_df = batch_df.filter(
                received_at < timestamp_ntz_literal(batch_starts[i + 1])
            )
        progress = {"plan": plan_id, "next_batch": i + 1}
        table.add(update_versions(batch_df, PUBLISHER_DAY_KEY), progress)


def metric_updates_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Merge the feed and return daily metrics labelled ``kept``, ``updated`` or ``inserted``.

    Updates with a missing publisher-day key are quarantined in a separate table. The stored table
    is reinitialized if the extract has changed.
    """
    metrics = read_metrics(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    updates_df = read_table(spark, source_dir, METRIC_UPDATES)
    table, _ = run_concurrently(
        spark,
        lambda: prepare_source_table(
            warehouse, DAILY_METRICS.name, metrics, PUBLISHER_DAY_KEY
        ),
        lambda: warehouse.replace(
            UNKEYED_UPDATES_TABLE,
            filter_missing_keys(updates_df, PUBLISHER_DAY_KEY).distinct(),
        ),
    )
    merge_metric_updates(table, updates_df, batches)
    change_type = (
        when(isnull("update_id"), "kept")
        .when(col("in_extract"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *DAILY_METRICS.columns, "update_id", change_type.alias("change")
    )


def enriched_actuals_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    received_since: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the date-partitioned table of revenue and converted proceeds.

    The table is fully loaded from the extracts on the first run and whenever the extracts or
    exchange rates change. Every run then overwrites the partitions that have an update in either
    feed. Once updates have been applied, later runs can pass ``received_since`` to rebuild only
    the dates with an update received at or after that time.
    """
    metrics, share, rates, metric_updates, share_updates = (
        read_table(spark, source_dir, source)
        for source in (
            DAILY_METRICS,
            REVENUE_SHARE,
            EXCHANGE_RATES,
            METRIC_UPDATES,
            SHARE_UPDATES,
        )
    )
    warehouse = Warehouse(spark, output_dir)
    inputs = {"metrics": metrics, "share": share, "rates": rates}
    fingerprints = map_concurrently(spark, fingerprint, inputs)
    if warehouse.properties(DAILY_PROCEEDS_TABLE).get("extracts") != fingerprints:
        initial_df = _compute_daily_proceeds(
            extract_to_versions(metrics.dropDuplicates(PUBLISHER_DAY_KEY)),
            extract_to_versions(share.dropDuplicates(PAGE_DAY_KEY)),
            rates,
        )
        warehouse.replace(
            DAILY_PROCEEDS_TABLE, initial_df, "date", {"extracts": fingerprints}
        )

    arrivals_df = filter_valid_keys(metric_updates, PUBLISHER_DAY_KEY).select(
        "date", "received_at"
    )
    arrivals_df = arrivals_df.union(
        filter_valid_keys(share_updates, PAGE_DAY_KEY).select("date", "received_at")
    )
    if received_since is not None and warehouse.properties(DAILY_PROCEEDS_TABLE).get(
        "has_updates"
    ):
        arrivals_df = arrivals_df.filter(
            col("received_at") >= timestamp_ntz_literal(received_since)
        )
    affected_dates = collect_distinct_dates(arrivals_df)
    rebuilt_df = _compute_daily_proceeds(
        apply_updates(metrics, metric_updates, PUBLISHER_DAY_KEY).filter(
            date_in(affected_dates)
        ),
        apply_updates(share, share_updates, PAGE_DAY_KEY).filter(
            date_in(affected_dates)
        ),
        rates,
    )
    warehouse.replace_days(
        DAILY_PROCEEDS_TABLE, rebuilt_df, affected_dates, {"has_updates": True}
    )
    return warehouse.read(DAILY_PROCEEDS_TABLE)


def refresh_report(
    sources: ReportSources,
    metric_updates: DataFrame,
    share_updates: DataFrame,
    calendar: RunCalendar,
    warehouse: Warehouse,
) -> DataFrame:
    """Apply updates received before the run date, refit the models and replace the stored report.

    Returns the new report with ``was_estimated``, each row's flag in the previous report. The
    previous report stays readable until the new one is committed.
    """

    def materialize_as_of(
        name: str, extract_df: DataFrame, updates_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        # These tables are cut off at the run date, so keep them separate from the full-feed tables.
        return materialize_source_as_of(
            warehouse, f"as_of/{name}", extract_df, updates_df, keys, calendar.run_date
        )

    previous_report_df = warehouse.read(REPORT)
    metrics, share = run_concurrently(
        warehouse.spark,
        lambda: materialize_as_of(
            DAILY_METRICS.name, sources.metrics, metric_updates, PUBLISHER_DAY_KEY
        ),
        lambda: materialize_as_of(
            REVENUE_SHARE.name, sources.share, share_updates, PAGE_DAY_KEY
        ),
    )
    store_production_models(metrics, calendar, warehouse)
    updated_sources = replace(sources, metrics=metrics, share=share)
    return publish_report(
        updated_sources, calendar, warehouse, ALL_DAYS, previous_report_df
    )


def revenue_report_refresh(
    spark: SparkSession,
    source_dir: str,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report, refresh it after the reporting lag, and show the replaced estimates."""
    sources = ReportSources.read(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    feeds = [
        read_table(spark, source_dir, feed) for feed in (METRIC_UPDATES, SHARE_UPDATES)
    ]
    store_production_models(sources.metrics, calendar, warehouse)
    publish_report(sources, calendar, warehouse)
    return refresh_report(
        sources, *feeds, calendar.later(calendar.lag_days), warehouse
    ).select(
        *PUBLISHER_DAY_KEY,
        "actual_ps_revenue_cad",
        "estimated_revenue_cad",
        "actual_np_cad",
        "estimated_net_proceeds_cad",
        "was_estimated",
        "is_estimated",
    )


def _compute_daily_proceeds(
    metrics: DataFrame, share: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join the latest metrics and revenue share (each unique by name and date) and convert to CAD."""
    proceeds_df = share.select(
        col("page_name").alias(PUBLISHER),
        "date",
        "net_proceeds",
        col("update_id").alias("share_update_id"),
    )
    joined_df = with_measures(metrics.filter(has_audience())).join(
        proceeds_df, PUBLISHER_DAY_KEY, "left"
    )
    return convert_proceeds(joined_df, rates).select(
        "date",
        PUBLISHER,
        "topsnap_views",
        REVENUE_COLUMN,
        "net_proceeds",
        "net_proceeds_cad",
        coalesce("update_id", "share_update_id").isNotNull().alias("is_refreshed"),
    )
