"""Detect hot keys and mitigate join skew by salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from accrue.runtime import TASK_ROWS, materialize


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return keys with over ``task_rows`` rows and the number of ``parts`` to split each into."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > task_rows)
        .select(*keys, ceil(col("count") / task_rows).alias("parts"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Inner join, salting hot keys with a hash of ``salt_col`` and replicating their lookup rows.

    Adaptive query execution (AQE) splits skewed joins by size in bytes, which triggers too late
    when each row is expensive to process downstream.
    """
    # Materialize the hot keys so Spark can use their actual size to decide whether to broadcast.
    hot_keys_df = materialize(find_hot_keys(df, keys, task_rows))
    num_salts = coalesce("parts", lit(1))
    salted_df = df.join(hot_keys_df, list(keys), "left").select(
        *df.columns, pmod(xxhash64(salt_col), num_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
