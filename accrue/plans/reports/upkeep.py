"""Suggested corrections to the report's manually maintained inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from accrue.functions.statistics import total
from accrue.operators.selection import is_paid, is_unpaid, select_publisher_days
from accrue.periods import DEFAULT_CALENDAR, RunCalendar
from accrue.sources.schemas import (
    EXCLUDED_PUBLISHERS,
    PAGE_DAY_KEY,
    PUBLISHER,
    REVENUE_SHARE,
)
from accrue.sources.tables import read_metrics, read_table


def page_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List revenue share pages that match no publisher and suggest the likely match for each.

    ``candidates`` counts the publishers whose name differs only in case or whitespace. A match is
    suggested only if it is unique, because distinct publishers can share a normalized name.
    """
    publishers = read_metrics(spark, source_dir).select(PUBLISHER).distinct()
    match_candidates = publishers.groupBy(
        _normalize_name(PUBLISHER).alias("folded")
    ).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min(PUBLISHER)).alias("suggested_publisher"),
    )
    return (
        read_table(spark, source_dir, REVENUE_SHARE)
        .dropDuplicates(PAGE_DAY_KEY)
        .groupBy("page_name")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            total(col("net_proceeds")).alias("net_proceeds"),
        )
        .join(publishers, col("page_name") == col(PUBLISHER), "left_anti")
        .withColumn("folded", _normalize_name("page_name"))
        .join(match_candidates, "folded", "left")
        .fillna({"candidates": 0})
        .drop("folded")
    )


def exclusion_list_review(
    spark: SparkSession, source_dir: str, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Recommend changes to the exclusion list based on the data in the training window.

    * ``add``: only unpaid days, more than the grace period, so its estimated revenue is spurious.
    * ``remove``: paid on most days, so its unpaid days are gaps that should be estimated.
    * ``check_name``: has no rows in the window, so it is inactive or misspelled.
    """
    paid_days = col("paid_days")
    unpaid_days = col("unpaid_days")
    is_excluded = isnotnull("listings")
    day_counts = (
        select_publisher_days(read_metrics(spark, source_dir), calendar.training)
        .groupBy(PUBLISHER)
        .agg(
            count_if(is_paid()).alias("paid_days"),
            count_if(is_unpaid()).alias("unpaid_days"),
        )
    )
    grouped_exclusions = read_table(spark, source_dir, EXCLUDED_PUBLISHERS).groupBy(
        PUBLISHER
    )
    recommendation = (
        when(paid_days.isNull(), "check_name")
        .when(is_excluded & (paid_days > unpaid_days), "remove")
        .when(
            ~is_excluded & (paid_days == 0) & (unpaid_days > calendar.grace_days), "add"
        )
    )
    return (
        day_counts.join(
            grouped_exclusions.agg(count("*").alias("listings")), PUBLISHER, "full"
        )
        .select(PUBLISHER, recommendation.alias("advice"), paid_days, unpaid_days)
        .dropna(subset=["advice"])
        .fillna(0)
    )


def _normalize_name(col_name: str) -> Column:
    # Keep this join key non-nullable, or Spark evaluates it on every source row to filter out nulls.
    return coalesce(lower(trim(regexp_replace(col_name, r"[\s\p{Z}]+", " "))), lit(""))
