"""Skew-resistant window functions for groups too large for one task.

A standard window sends an entire group to a single task. These operators range-partition the rows
into partitions of roughly equal size, apply the window within each one and carry a one-row summary
across partition boundaries, so skewed group sizes do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from accrue.operators.skew import find_hot_keys
from accrue.runtime import TASK_ROWS, materialize

SortOrder = Sequence[Column | str]


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, amounts: dict[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each amount within its group, including the current row.

    The group total is also added, as ``<name>_total``. ``order`` must uniquely identify the rows
    within a group. Keys and amounts must not be null.
    """
    partitioned_df = _range_partition(rows, keys, order)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {f"{name}_total": F.sum(name).over(full_window) for name in amounts}
    offsets_df = (
        partitioned_df.groupBy("_slice", *keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(
            totals | {name: F.sum(name).over(preceding_window) for name in amounts}
        )
    )
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = [
        (coalesce(name, lit(0)) + F.sum(amount).over(running_window)).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned_df.join(offsets_df, ["_slice", *keys]).select(
        *rows.columns, *running_totals, *totals
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_totals(rows, keys, order, {name: lit(1)}).drop(f"{name}_total")


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median``, ``count`` and ``mean`` of each group's non-null values.

    Avoids the built-in median, which gathers all of a group's values in one task.
    """
    frequency = col("copies")
    cumulative_count = col("up_to")
    total_count = col("up_to_total")
    counts_df = (
        rows.dropna(subset=[value])
        .groupBy(*keys, value)
        .agg(count("*").alias("copies"))
    )
    # The middle values are those with at most half of all values on either side.
    is_middle = (2 * (cumulative_count - frequency) <= total_count) & (
        2 * cumulative_count >= total_count
    )
    return (
        add_running_totals(counts_df, keys, [value], {"up_to": frequency})
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("count"),
            (F.sum(frequency * col(value)) / F.sum(frequency)).alias("mean"),
            avg(when(is_middle, col(value))).alias("median"),
        )
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Deduplicate the rows and add the lagged ``value`` within each group as column ``name``.

    Rows with the same ``keys`` and ``order`` must be exact duplicates. Only groups larger than
    ``task_rows`` incur the cost of range partitioning; the rest need a single shuffle.
    """
    hot_keys_df = materialize(find_hot_keys(rows, keys, task_rows).select(*keys))
    group_window = Window.partitionBy(*keys).orderBy(*order)
    sort_key = struct(*order)
    small_groups_df = (
        rows.join(hot_keys_df, list(keys), "left_anti")
        .withColumns(
            {
                name: lag(value).over(group_window),
                "_after": lag(sort_key).over(group_window),
            }
        )
        .filter(~sort_key.eqNullSafe(col("_after")))
        .select(*rows.columns, name)
    )
    if hot_keys_df.isEmpty():
        return small_groups_df
    large_groups_df = rows.join(hot_keys_df, list(keys), "left_semi").distinct()
    return small_groups_df.unionByName(
        _lag_across_partitions(large_groups_df, keys, order, value, name)
    )


def _lag_across_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    partitioned_df = _range_partition(rows, keys, order)
    # Only a partition's last row needs to be carried over, to the next non-empty partition. One row
    # per shuffle partition bounds the size of this global window and of the broadcast below.
    boundary_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.max(struct(*keys, *order, value)).alias("last"))
        .select(
            lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
            *[col("last")[key].alias(key) for key in keys],
            col("last")[value].alias(name),
        )
    )
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    is_first = row_number().over(partition_window) == 1
    prev_value = when(is_first, col(name)).otherwise(lag(value).over(partition_window))
    joined_df = partitioned_df.join(broadcast(boundary_df), ["_slice", *keys], "left")
    return joined_df.select(*rows.columns, prev_value.alias(name))


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to keep partition IDs stable across reads.
    partitioned_df = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
