"""Data quality checks for source issues that estimation would mask, miss or get wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from accrue.functions.measures import apply_split
from accrue.functions.statistics import mean_absolute_error, total
from accrue.operators.lookups import (
    join_exchange_rate,
    join_exclusions,
    join_proceeds,
    join_profile,
)
from accrue.operators.reshaping import aggregate_by_case, union_with_label
from accrue.operators.selection import (
    REVENUE_COLUMN,
    is_unpaid,
    all_positive,
    select_publisher_days,
)
from accrue.operators.series import TVV_SERIES
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import (
    AGE_COLUMNS,
    DAILY_METRICS,
    EXCHANGE_RATES,
    EXCLUDED_PUBLISHERS,
    PAGE_DAY_KEY,
    PUBLISHER,
    PUBLISHER_DAY_KEY,
    PUBLISHER_PROFILE,
    REVENUE_SHARE,
)
from accrue.sources.tables import read_metrics, read_table

# HyperLogLog sketches with 2**14 registers have a relative error of about 0.8%.
SKETCH_LG_CONFIG_K = 14


def source_validation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the rows that fail each validation rule. A missing or mistyped column fails the job.

    Returns one row per table and rule, including rules with no failures. Duplicate rows are each
    counted, and a row can fail several rules. Revenue is only checked on settled days.
    """
    is_settled = calendar.settled.holds()
    metric_rules = {
        "no_views": coalesce("topsnap_views", lit(0)) <= 0,
        "no_audience": coalesce("demo_age_25_to_34", lit(0)) <= 0,
        "null_age": greatest(*map(isnull, AGE_COLUMNS)),
        "null_revenue": is_settled & isnull("revenue_cad"),
        "no_revenue": is_settled & (col("revenue_cad") <= 0),
    }
    checks = [
        (DAILY_METRICS, metric_rules),
        (REVENUE_SHARE, {"null_proceeds": isnull("net_proceeds")}),
        (PUBLISHER_PROFILE, {"null_split": isnull("general_show_split")}),
        (EXCHANGE_RATES, {"null_rate": isnull("cad")}),
    ]
    failure_counts = {
        source.name: _count_failures(
            read_table(spark, source_dir, source),
            rules,
            may_repeat=source in (DAILY_METRICS, REVENUE_SHARE),
        )
        for source, rules in checks
    }
    return union_with_label("table_name", failure_counts)


def lookup_coverage(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count settled days missing proceeds or an exchange rate, and orphaned proceeds, per name.

    These explain null proceeds in the report. A name with only ``orphan_share_days`` is usually a
    misspelled page name; see ``page_name_suggestions``.
    """
    metric_days = read_metrics(spark, source_dir).select(
        *PUBLISHER_DAY_KEY, lit(True).alias("is_measured"), lit(False).alias("is_paid")
    )
    share_days = read_table(spark, source_dir, REVENUE_SHARE).select(
        *PAGE_DAY_KEY, lit(False), isnotnull("net_proceeds")
    )
    has_metrics = col("is_measured")
    return (
        metric_days.union(share_days)
        .filter(calendar.settled.holds())
        .groupBy(*PUBLISHER_DAY_KEY)
        .agg(
            bool_or(has_metrics).alias("is_measured"),
            bool_or("is_paid").alias("is_paid"),
        )
        .transform(join_exchange_rate, read_table(spark, source_dir, EXCHANGE_RATES))
        .groupBy(PUBLISHER)
        .agg(
            count_if(has_metrics).alias("metric_days"),
            count_if(has_metrics & ~col("is_paid")).alias("days_without_proceeds"),
            count_if(has_metrics & isnull("cad")).alias("days_without_rate"),
            count_if(~has_metrics).alias("orphan_share_days"),
        )
        .transform(join_profile, read_table(spark, source_dir, PUBLISHER_PROFILE))
        .withColumn("has_split", isnotnull("general_show_split"))
        .drop("general_show_split")
        .withColumnRenamed(PUBLISHER, "name")
    )


def proceeds_reconciliation(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile paid proceeds with those expected from the profile split, per publisher and month.

    Estimated proceeds depend on the split, so an ``implied_split`` far from it indicates a stale
    profile. Only settled days with revenue, proceeds and an exchange rate are compared.
    """
    revenue_share = read_table(spark, source_dir, REVENUE_SHARE)
    split = col("general_show_split")
    proceeds = col("net_proceeds_cad")
    total_retained = F.sum(REVENUE_COLUMN)
    return (
        select_publisher_days(
            read_metrics(spark, source_dir),
            calendar.settled,
            all_positive("revenue_cad"),
        )
        .transform(
            join_proceeds, revenue_share, read_table(spark, source_dir, EXCHANGE_RATES)
        )
        .filter(proceeds.isNotNull())
        .transform(join_profile, read_table(spark, source_dir, PUBLISHER_PROFILE))
        .groupBy(PUBLISHER, trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("days"),
            total_retained.alias("retained_cad"),
            F.sum(proceeds).alias("paid_cad"),
            try_divide(F.sum(proceeds), total_retained).alias("implied_split"),
            F.max(split).alias("general_show_split"),
            apply_split(total_retained, F.max(split)).alias("expected_cad"),
            mean_absolute_error(
                apply_split(col(REVENUE_COLUMN), split), proceeds
            ).alias("daily_mae"),
        )
    )


def unpaid_revenue_runs(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find runs of consecutive settled days on which a publisher had views but no revenue.

    ``is_open`` marks runs that reach the last settled day. A long open run suggests the publisher
    no longer earns revenue and should be excluded. A missing day or null revenue ends a run.
    """
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = unix_date("date") - row_number().over(TVV_SERIES.by_date())
    return (
        select_publisher_days(
            read_metrics(spark, source_dir), calendar.settled, is_unpaid()
        )
        .withColumn("run", run_id)
        .groupBy(PUBLISHER, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            F.sum("topsnap_views").alias("views"),
            (F.max("date") == lit(calendar.settled.last)).alias("is_open"),
        )
        .drop("run")
        .transform(join_exclusions, read_table(spark, source_dir, EXCLUDED_PUBLISHERS))
    )


def approx_unpaid_publishers(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the distinct count of unpaid publishers in the training window ending on each date.

    Each date is pre-aggregated into HyperLogLog sketches once, so only the sketches are exploded
    across the rolling windows.
    """
    is_active = all_positive("topsnap_views")
    conditions = {"active_publishers": is_active, "unpaid_publishers": is_unpaid()}
    return (
        select_publisher_days(read_metrics(spark, source_dir), calendar.settled)
        .groupBy("date")
        .agg(
            count_if(is_active).alias("active_days"),
            *[
                hll_sketch_agg(
                    when(condition, xxhash64(PUBLISHER)), SKETCH_LG_CONFIG_K
                ).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .withColumn("age", explode(sequence(lit(0), lit(calendar.training_days - 1))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("active_days").alias("active_days"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in conditions
            ],
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def _count_failures(
    df: DataFrame, rules: dict[str, Column], may_repeat: bool
) -> DataFrame:
    """Count failures per rule in a single scan, adding a duplicate-row check if ``may_repeat``."""
    row_count = col("count") if may_repeat else lit(1)
    failures = {rule: when(is_invalid, row_count) for rule, is_invalid in rules.items()}
    if may_repeat:
        df = df.groupBy(*df.columns).count()
        failures = {"repeated_row": row_count - 1, **failures}
    aggregations = {
        rule: [
            total(row_count).alias("rows_checked"),
            total(failed_count).alias("rows_failed"),
        ]
        for rule, failed_count in failures.items()
    }
    return aggregate_by_case(df, "rule", aggregations)
