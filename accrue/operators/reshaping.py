"""Union and reshape multiple results into a single long-format DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, inline_outer, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's mapping key."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def aggregate_by_case(
    df: DataFrame,
    case_col: str,
    cases: Mapping[str | int, Sequence[Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and case, with the case in ``case_col`` followed by its aggregates.

    All cases are computed in one pass, without duplicating the input rows. A case with no matching
    rows still appears in the output.
    """
    case_structs = [
        struct(lit(case).alias(case_col), *aggs) for case, aggs in cases.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*case_structs).alias("cases"))
        .select(*keys, inline("cases"))
    )


def unpivot_cases(
    df: DataFrame,
    case_col: str,
    cases: Mapping[str | int, Column],
    id_cols: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and case, with ``id_cols``, ``case_col`` and ``value``.

    With many cases, grouping these rows is faster than ``aggregate_by_case``, whose single
    aggregate gets too wide for whole-stage code generation. Partial aggregation collapses the
    extra rows before any shuffle.
    """
    case_structs = [
        struct(lit(case).alias(case_col), value.cast("double").alias("value"))
        for case, value in cases.items()
    ]
    # With inline instead of inline_outer, Spark would build each array twice, once to check whether
    # it is empty.
    return df.select(*id_cols, array(*case_structs).alias("cases")).select(
        *id_cols, inline_outer("cases")
    )


def fill_missing_cases(
    df: DataFrame, case_col: str, cases: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each case missing from ``case_col``, filling the ``counts`` columns with 0."""
    all_cases_df = df.sparkSession.range(1).select(
        explode(lit(list(cases))).alias(case_col)
    )
    return all_cases_df.join(df, case_col, "left").fillna(0, list(counts))


def partitionwise_cross_join(
    streamed_df: DataFrame, buffered_df: DataFrame
) -> DataFrame:
    """Cross join two materialized DataFrames without a shuffle or broadcast.

    Each task reads one partition from each side and holds only that of ``buffered_df`` in memory.
    """
    return streamed_df.hint("shuffle_replicate_nl").crossJoin(buffered_df)
