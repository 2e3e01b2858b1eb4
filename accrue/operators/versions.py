"""Apply update feeds in which each record is a complete new version of a source row.

The version with the latest ``reported_at`` wins, with ties broken by the highest ``update_id``.
Because this is a max aggregation, it can be partially computed before the shuffle, which mitigates
skew from hot keys. The result does not depend on how updates are batched, ordered or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from accrue.sources.schemas import PUBLISHER, PUBLISHER_DAY_KEY

VERSION_COLUMNS = ["reported_at", "update_id"]


def filter_valid_keys(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the updates whose key columns are all non-null."""
    for key in keys:
        updates = updates.filter(col(key).isNotNull())
    return updates


def filter_missing_keys(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the updates with a null key column, adding a ``reason`` that lists the missing keys."""
    missing_keys = concat_ws(" and ", *[when(col(key).isNull(), key) for key in keys])
    return updates.filter(missing_keys != "").withColumn(
        "reason", concat(lit("missing "), missing_keys)
    )


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Return the latest version per key. Columns in ``agg_exprs`` aggregate over all versions."""
    payload = [
        name
        for name in versions.columns
        if name not in (*keys, *VERSION_COLUMNS, *agg_exprs)
    ]
    aggregates = [column.alias(name) for name, column in agg_exprs.items()]
    latest_version = F.max(struct(*VERSION_COLUMNS, *payload)).alias("won")
    latest_df = versions.groupBy(*keys).agg(latest_version, *aggregates)
    return latest_df.select(*keys, "won.*", *agg_exprs).select(*versions.columns)


def extract_to_versions(extract: DataFrame) -> DataFrame:
    """Convert a source extract to baseline versions that any update supersedes."""
    return extract.withColumns(
        {
            "reported_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
            "in_extract": lit(True),
        }
    )


def update_versions(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert updates with valid keys to the same schema as ``extract_to_versions``."""
    return (
        filter_valid_keys(updates, keys)
        .drop("received_at")
        .withColumn("in_extract", lit(False))
    )


def merge_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version per key, tracking whether the key was in the source extract."""
    return get_latest_versions(versions, keys, in_extract=bool_or("in_extract"))


def apply_updates(
    extract: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert an update feed into a source extract. ``update_id`` is null for rows not updated."""
    versions = extract_to_versions(extract).unionByName(update_versions(updates, keys))
    return merge_versions(versions, keys)


def build_state_history(
    versions: DataFrame,
    value_columns: Sequence[str],
    first_seen: Column,
    num_snapshots: int,
) -> DataFrame:
    """Build each publisher-day's history (SCD Type 2) over daily snapshots numbered from 0.

    ``first_seen`` is the first snapshot that includes a version. Each row holds the
    ``value_columns`` valid from snapshot ``since`` (inclusive) to ``until`` (exclusive), along with
    the ``final`` values. ``previous`` is the preceding row's ``since``. Versions are reduced to one
    per snapshot before windowing, so window size does not depend on how often a day was updated.
    """
    since = least(greatest(first_seen, lit(0)), lit(num_snapshots))
    ordered_window = Window.partitionBy(*PUBLISHER_DAY_KEY).orderBy("since")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        versions.groupBy(*PUBLISHER_DAY_KEY, since.alias("since"))
        .agg(F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("state"))
        # Partition by publisher only, so later windows across its days can reuse this shuffle.
        .repartition(PUBLISHER)
        .withColumns(
            {
                "previous": lag("since").over(ordered_window),
                "until": lead("since", default=num_snapshots).over(ordered_window),
                "final": F.max("state").over(full_window),
                "state": F.max("state").over(ordered_window),
            }
        )
        .withColumns({name: col("state")[name] for name in value_columns})
        .drop("state")
    )


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[date]:
    """Collect the sorted distinct dates to the driver. The date range bounds the result size."""
    return sorted(day for (day,) in df.select(column).distinct().collect())
