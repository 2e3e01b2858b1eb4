"""Fit a two-way fixed effects model (series effect + day effect) by least squares.

Eliminating the series effects leaves one equation per day. The system is solved with the conjugate
gradient method, using one Spark pass over the series per iteration. Only vectors with one element
per day are collected to the driver, so the number of series is not limited.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
)

from accrue.functions.literals import array_literal
from accrue.functions.statistics import array_sum
from accrue.operators.series import TVV_SERIES, SeriesSpec
from accrue.runtime import materialize

Reducer = Callable[[Column], Column]


def estimate_day_effects(
    points_df: DataFrame, series: SeriesSpec = TVV_SERIES, tolerance: float = 1e-11
) -> DataFrame:
    """Return the observation count (``points``) and estimated ``effect`` for each ``date``.

    Effects are comparable within a connected component of days linked by shared series, and are
    centered to mean 0 in each component.
    """
    panel_df = materialize(
        points_df.groupBy(*series.keys)
        .agg(
            collect_set(struct("date", col(series.value).alias("value"))).alias("days")
        )
        .select("days", (array_sum(col("days.value")) / size("days")).alias("mean"))
    )
    daily_df = materialize(
        panel_df.select(inline("days"), "mean")
        .groupBy("date")
        .agg(
            count("*").alias("points"),
            F.sum(col("value") - col("mean")).alias("excess"),
        )
    )
    daily_rows = daily_df.collect()
    if not daily_rows:
        return daily_df.withColumnRenamed("excess", "effect")

    day_vectors = _DayVectors(panel_df, [row.date for row in daily_rows])
    counts = day_vectors.vector([(row.date, row.points) for row in daily_rows])
    demeaned_sums = day_vectors.vector([(row.date, row.excess) for row in daily_rows])
    effects = _solve_effects(day_vectors, demeaned_sums, counts, tolerance)
    components = _connected_day_components(day_vectors)
    effects -= (
        np.bincount(components, effects) / np.maximum(np.bincount(components), 1)
    )[components]
    return daily_df.select(
        "date", "points", day_vectors.look_up(effects, col("date")).alias("effect")
    )


class _DayVectors:
    """Distributed operations over the series on dense vectors indexed by day."""

    def __init__(self, panel_df: DataFrame, dates: list[date]):
        self.calendars = panel_df.select(col("days.date").alias("dates"))
        self.first = min(dates)
        self.size = (max(dates) - self.first).days + 1

    def vector(self, daily_values: list[tuple[date, float]]) -> np.ndarray:
        """Build a dense vector over the full date range, filling missing days with 0."""
        vector = np.zeros(self.size)
        for day, value in daily_values:
            vector[(day - self.first).days] = value
        return vector

    def look_up(self, vector: np.ndarray, day: Column) -> Column:
        """Return the vector element for each row's ``day``."""
        return array_literal(vector.tolist(), "double")[datediff(day, lit(self.first))]

    def sweep(
        self, vector: np.ndarray, series_reducer: Reducer, day_reducer: Reducer
    ) -> list[tuple[date, float]]:
        """Reduce the vector over each series' days, then aggregate those results by day."""
        values = transform("dates", lambda day: self.look_up(vector, day))
        reduced_df = self.calendars.withColumn("number", series_reducer(values))
        exploded_df = reduced_df.select(explode("dates").alias("date"), "number")
        return exploded_df.groupBy("date").agg(day_reducer(col("number"))).collect()


def _solve_effects(
    day_vectors: _DayVectors,
    demeaned_sums: np.ndarray,
    counts: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the normal equations for the day effects by preconditioned conjugate gradient.

    The effects, demeaned within each series and summed by day, must equal ``demeaned_sums``.
    """
    preconditioner = 1 / np.maximum(counts, 1)
    effects = np.zeros(day_vectors.size)
    residual = demeaned_sums
    direction = residual * preconditioner
    rho = residual @ (residual * preconditioner)
    # In exact arithmetic, this would converge in at most one iteration per day.
    for _ in range(2 * day_vectors.size + 10):
        if np.abs(residual * preconditioner).max() <= tolerance:
            return effects
        mean_sums = day_vectors.sweep(
            direction, lambda values: array_sum(values) / size("dates"), F.sum
        )
        matvec = counts * direction - day_vectors.vector(mean_sums)
        step_size = rho / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        prev_rho = rho
        rho = residual @ (residual * preconditioner)
        direction = residual * preconditioner + rho / prev_rho * direction
    raise ArithmeticError("the day effects did not converge")


def _connected_day_components(day_vectors: _DayVectors) -> np.ndarray:
    """Label each day with the index of the earliest day in its connected component."""
    components = np.arange(day_vectors.size)
    while True:
        merged = components.copy()
        for day, min_component in day_vectors.sweep(components, array_min, F.min):
            component = components[(day - day_vectors.first).days]
            merged[component] = min(merged[component], min_component)
        while not np.array_equal(merged, merged[merged]):
            merged = merged[merged]
        if np.array_equal(merged, components):
            return components
        components = merged
