"""Aggregate and array statistics that return null instead of failing when undefined."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    count_if,
    covar_pop,
    floor,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

# The 5% critical value and minimum sample size for the KPSS level-stationarity test.
KPSS_CRITICAL_VALUE = 0.463
KPSS_MIN_VALUES = 10


def has_multiple_values(value: Column) -> Column:
    """Aggregate: check whether values differ, avoiding the floating-point error of a variance."""
    return F.min(value) < F.max(value)


def total(value: Column) -> Column:
    """Aggregate: sum the values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def pair_count(x: Column, y: Column) -> Column:
    """Aggregate: count the rows where both values are non-null."""
    return count_if(x.isNotNull() & y.isNotNull())


def correlation(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Aggregate: compute the Pearson correlation over rows where both values are non-null."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        (F.count(x) >= min_pairs) & has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def mean_absolute_error(estimate: Column, actual: Column) -> Column:
    """Aggregate: compute the MAE over rows where both values are non-null."""
    return avg(F.abs(estimate - actual))


def mean_squared_error(estimate: Column, actual: Column) -> Column:
    """Aggregate: compute the MSE over rows where both values are non-null."""
    error = estimate - actual
    return avg(error * error)


def root_mean_squared_error(estimate: Column, actual: Column) -> Column:
    """Aggregate: compute the RMSE over rows where both values are non-null."""
    # Clamp to the MAE: when all errors are equal, rounding can leave the RMSE just below it.
    return greatest(
        sqrt(mean_squared_error(estimate, actual)),
        mean_absolute_error(estimate, actual),
    )


def r2_score(estimate: Column, actual: Column) -> Column:
    """Aggregate: compute the fraction of the actuals' variance explained by the estimates."""
    unexplained = try_divide(mean_squared_error(estimate, actual), var_pop(actual))
    return when(has_multiple_values(actual), 1 - unexplained)


def row_median(values: Sequence[Column], non_null_count: Column) -> Column:
    """Return the row-wise median of ``values``, given how many of them are non-null."""
    sorted_values = sort_array(array(*values), asc=False)
    middle = [
        get(sorted_values, shiftright(n, 1))
        for n in (non_null_count - 1, non_null_count)
    ]
    return (middle[0] + middle[1]) / 2


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_tail(values: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(values, 2, size(values))


def differences(values: Column) -> Column:
    """Return the first differences of an array."""
    return array_compact(
        zip_with(array_tail(values), values, lambda curr, prev: curr - prev)
    )


def kpss_statistic(values: Column) -> Column:
    """Compute the KPSS statistic of an array. Larger values indicate a non-stationary level.

    See Kwiatkowski, Phillips, Schmidt and Shin (1992). Returns null for short or constant arrays.
    """

    def compute_statistic(series: Column) -> Column:
        count = size(series)
        residuals = bind_once(
            array_sum(series) / count,
            lambda mean: transform(series, lambda x: x - mean),
        )
        return when(
            (count >= KPSS_MIN_VALUES) & (array_min(series) < array_max(series)),
            bind_once(
                residuals,
                lambda e: try_divide(
                    _sum_squared_partial_sums(e), _scaled_long_run_variance(e) * count
                ),
            ),
        )

    return bind_once(values, compute_statistic)


def differencing_order(kpss_level: Column, kpss_of_differences: Column) -> Column:
    """Return the differencing order needed for stationarity under the KPSS test, capped at 2."""
    nonzero_order = when(kpss_of_differences > KPSS_CRITICAL_VALUE, 2).otherwise(1)
    return when(kpss_level > KPSS_CRITICAL_VALUE, nonzero_order).otherwise(0)


def _sum_squared_partial_sums(residuals: Column) -> Column:
    """Return the sum of the squared partial sums of the residuals."""

    def accumulate(acc: Column, value: Column) -> Column:
        partial_sum = acc.running + value
        sum_of_squares = acc.squares + partial_sum * partial_sum
        return struct(partial_sum.alias("running"), sum_of_squares.alias("squares"))

    initial = struct(lit(0.0).alias("running"), lit(0.0).alias("squares"))
    return aggregate(residuals, initial, accumulate).squares


def _scaled_long_run_variance(residuals: Column) -> Column:
    """Return the Bartlett-weighted long-run variance multiplied by the sample size."""
    count = size(residuals)
    max_lag = floor(sqrt(count) * 3 / 13).cast("int")

    def weighted_lag_product_sum(lag: Column) -> Column:
        lagged = F.slice(residuals, 1, count - lag)
        current = F.slice(residuals, lag + 1, count - lag)
        weight = when(lag == 0, 1.0).otherwise(2 * (1 - lag / (max_lag + 1)))
        return weight * array_sum(zip_with(lagged, current, lambda x, y: x * y))

    return array_sum(transform(sequence(lit(0), max_lag), weighted_lag_product_sum))
