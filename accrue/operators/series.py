"""Preprocessing operators for many daily time series at once.

Each operator takes one row per series and day, overwrites the value column with the cleaned values
and adds columns that describe the adjustment. All windows are partitioned by series, so chained
operators share one shuffle, and the size of each window partition is bounded by the date range.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    first,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    lag,
    lead,
    lit,
    percentile,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from accrue.functions.statistics import row_median
from accrue.sources.schemas import PUBLISHER

# Converts a median absolute deviation (MAD) to the standard deviation of Gaussian noise.
MAD_TO_SIGMA = 1.4826
# Four standard deviations of daily noise, expressed in MADs of the first differences.
STEP_THRESHOLD = 4.1934
MIN_STEP_SIZE = 1e-9
# Level shifts that differ only by floating-point error are treated as ties.
TIE_TOLERANCE = 1e-12
QUARTER_DAYS = 91


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns and value column of a time series indexed by ``date``."""

    keys: tuple[str, ...] = (PUBLISHER,)
    value: str = "tvv"

    def whole(self) -> WindowSpec:
        """Return a window over all rows of a series."""
        return self.by_date().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def so_far(self) -> WindowSpec:
        """Return a cumulative window from the start of a series to the current row."""
        return self.by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def by_date(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("date")

    def days_between(self, start: int, end: int) -> WindowSpec:
        """Return a range window with bounds in calendar days relative to the current row."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(unix_date("date"))
            .rangeBetween(start, end)
        )

    def days_earlier(self, days: int) -> Column:
        """Return the value lagged by exactly ``days`` calendar days, or null if it is missing."""
        return F.max(self.value).over(self.days_between(-days, -days))

    def per(self, key: str) -> SeriesSpec:
        """Return a copy of this spec with ``key`` as an additional key column."""
        return replace(self, keys=(*self.keys, key))


TVV_SERIES = SeriesSpec()


def distinct_by_series(df: DataFrame, series: SeriesSpec = TVV_SERIES) -> DataFrame:
    """Drop exact duplicates and partition by series, using one shuffle instead of two.

    Map-side aggregation into a set per series removes duplicates before the shuffle. The input must
    have at most one distinct row per series and day, so that the date range bounds the set size.
    """
    non_key_cols = [name for name in df.columns if name not in series.keys]
    grouped_df = df.groupBy(*series.keys).agg(
        collect_set(struct(*non_key_cols)).alias("_days")
    )
    return grouped_df.select(*series.keys, inline("_days"))


def deduplicate_daily(df: DataFrame, series: SeriesSpec = TVV_SERIES) -> DataFrame:
    """Keep one row per series and date, partitioned by series. Null dates are treated as equal.

    Each series is shuffled as one record, so its key is not repeated and no task needs a hash table
    of all its dates. Spark cannot prune columns or push filters into that record, so select columns
    and filter dates beforehand.
    """
    payload_cols = [name for name in df.columns if name not in (*series.keys, "date")]
    sorted_rows = sort_array(collect_set(struct("date", *payload_cols)))
    days = col("_days")
    first_per_date = F.filter(
        days, lambda day, i: (i == 0) | ~day.date.eqNullSafe(get(days, i - 1).date)
    )
    grouped_df = df.groupBy(*series.keys).agg(sorted_rows.alias("_days"))
    return grouped_df.select(*series.keys, first_per_date.alias("_days")).select(
        *series.keys, inline_outer("_days")
    )


def cap_history(df: DataFrame, days: int, series: SeriesSpec = TVV_SERIES) -> DataFrame:
    """Keep the last ``days`` calendar days of each series, ending at its latest date."""
    age = datediff(F.max("date").over(series.whole()), "date")
    return df.withColumn("_age", age).filter(col("_age") < days).drop("_age")


def fill_missing_dates(df: DataFrame, series: SeriesSpec = TVV_SERIES) -> DataFrame:
    """Insert a null-valued row, flagged ``is_filled``, for each missing date in a series."""
    return _explode_date_gaps(df, series).select(
        *_null_filled_columns(df, series), "is_filled"
    )


def interpolate_gaps(df: DataFrame, series: SeriesSpec = TVV_SERIES) -> DataFrame:
    """Insert missing dates and fill their values by linear interpolation.

    Adds ``is_filled`` and ``gap_days``, the length of the gap that contains a filled row.
    """
    value = col(series.value)
    with_next_df = df.withColumn("_next", lead(value).over(series.by_date()))
    interpolated = value + (col("_next") - value) * col("_offset") / col("_stride")
    return _explode_date_gaps(with_next_df, series).select(
        *_null_filled_columns(df.drop(series.value), series),
        when(col("is_filled"), interpolated).otherwise(value).alias(series.value),
        "is_filled",
        when(col("is_filled"), col("_stride") - 1).otherwise(0).alias("gap_days"),
    )


def clean_spikes(
    df: DataFrame,
    series: SeriesSpec = TVV_SERIES,
    radius: int = 3,
    num_sigmas: float = 3.0,
    min_change: float = 0.2,
) -> DataFrame:
    """Replace isolated spikes and dips with the rolling median (a Hampel filter).

    An outlier must also deviate by more than ``min_change`` times the median. Without this floor,
    low-variance windows would flag normal values. Adds ``local_median`` and ``is_outlier``.
    """
    value = col(series.value)
    median = col("local_median")
    num_non_null = col("_known")
    by_date = series.by_date()
    neighbours = {
        f"_near{offset + radius}": lead(value, offset).over(by_date)
        for offset in range(-radius, radius + 1)
    }
    count_expr = sum(isnotnull(name).cast("int") for name in neighbours)
    mad = row_median([F.abs(col(name) - median) for name in neighbours], num_non_null)
    threshold = greatest(num_sigmas * MAD_TO_SIGMA * mad, min_change * F.abs(median))
    return (
        df.withColumns(neighbours)
        .withColumn("_known", count_expr)
        .withColumn(
            "local_median", row_median([col(name) for name in neighbours], num_non_null)
        )
        .withColumn("is_outlier", F.abs(value - median) > threshold)
        .withColumn(series.value, when(col("is_outlier"), median).otherwise(value))
        .drop("_known", *neighbours)
    )


def adjust_steps(
    df: DataFrame,
    series: SeriesSpec = TVV_SERIES,
    width: int = 7,
    threshold: float = STEP_THRESHOLD,
) -> DataFrame:
    """Detect persistent level shifts and back-adjust earlier values to the current level.

    A row's shift is the mean of the ``width`` values starting at that row minus the mean of the
    preceding ``width``, net of the series' median drift. It is a step if it exceeds ``threshold``
    times the daily noise and no shift within ``width`` rows is larger. Ties go to the earliest row.
    Adds ``is_step`` and ``step_size``.
    """
    value = col(series.value)
    by_date = series.by_date()
    full_window = series.whole()
    neighbours = [lead(value, offset).over(by_date) for offset in range(-width, width)]
    sum_diff = sum(neighbours[width:]) - sum(neighbours[:width])
    shift = col("_rise") / width - width * col("_drift")
    noise = percentile(F.abs(col("_change") - col("_drift")), 0.5).over(full_window)
    abs_shift = F.abs("_shift")
    max_before = coalesce(
        F.max(abs_shift).over(by_date.rowsBetween(-width, -1)), lit(0.0)
    )
    max_after = coalesce(F.max(abs_shift).over(by_date.rowsBetween(1, width)), lit(0.0))
    is_step = (
        (abs_shift > greatest(threshold * noise, lit(MIN_STEP_SIZE)))
        & (abs_shift > max_before * (1 + TIE_TOLERANCE))
        & (abs_shift * (1 + TIE_TOLERANCE) >= max_after)
    )
    # Total minus cumulative sum is linear; Spark takes quadratic time for a row-to-end frame.
    step = coalesce("step_size", lit(0.0))
    adjustment = F.sum(step).over(full_window) - F.sum(step).over(series.so_far())
    return (
        df.withColumns({"_change": value - lag(value).over(by_date), "_rise": sum_diff})
        .withColumn("_drift", percentile("_change", 0.5).over(full_window))
        .withColumn("_shift", shift)
        .withColumn("step_size", when(is_step, col("_shift")))
        .withColumns(
            {"is_step": col("step_size").isNotNull(), series.value: value + adjustment}
        )
        .drop("_change", "_rise", "_drift", "_shift")
    )


def seasonal_adjust(
    days: DataFrame, period: int = QUARTER_DAYS, series: SeriesSpec = TVV_SERIES
) -> DataFrame:
    """Remove additive seasonality with an odd ``period`` from series that have no date gaps.

    Estimation needs two full periods, so shorter series are left unchanged. Adds ``trend`` (the
    centred moving average over one period), ``is_seasonal`` and ``seasonal_effect``.
    """
    if period % 2 == 0:
        raise ValueError(f"a centred trend needs an odd period, not {period}")
    value = col(series.value)
    by_date = series.by_date()
    full_window = series.whole()
    # Derive the trend from two cumulative sums, as a sliding frame would re-sum a period per row.
    # Subtracting the first value before summing keeps a constant series exactly constant.
    delta = value - col("_first")
    cumsum = col("_running")
    half = period // 2
    period_sum = lead(cumsum, half).over(by_date) - lag(cumsum - delta, half).over(
        by_date
    )
    phase_window = Window.partitionBy(*series.keys, col("_day") % period)
    mean_effect = avg(when(col("_day") <= period, col("_effect"))).over(full_window)
    effect = when(col("is_seasonal"), col("_effect") - mean_effect).otherwise(0.0)
    return (
        days.withColumns(
            {
                "is_seasonal": count(value).over(full_window) >= 2 * period,
                "_day": row_number().over(by_date),
                "_first": first(value).over(full_window),
            }
        )
        .withColumn("_running", F.sum(delta).over(series.so_far()))
        .withColumn("trend", col("_first") + period_sum / period)
        .withColumn("_effect", avg(value - col("trend")).over(phase_window))
        .withColumn("seasonal_effect", effect)
        .withColumn(series.value, value - col("seasonal_effect"))
        .drop("_day", "_first", "_running", "_effect")
    )


def smooth_trend(
    days: DataFrame, window: int = 3, series: SeriesSpec = TVV_SERIES
) -> DataFrame:
    """Apply a centred moving average over an odd ``window``, padding with the edge values."""
    if window % 2 == 0:
        raise ValueError(f"a centred average needs an odd window, not {window}")
    value = col(series.value)
    by_date = series.by_date()
    # Averaging the differences from the current value keeps a constant series exactly constant.
    diff_sum = lit(0.0)
    for shift_fn in (lag, lead):
        neighbour = value
        for offset in range(1, window // 2 + 1):
            neighbour = coalesce(shift_fn(value, offset).over(by_date), neighbour)
            diff_sum += neighbour - value
    return days.withColumn(series.value, value + diff_sum / window)


def collect_ordered_values(value: Column) -> Column:
    """Aggregate a series' values into a date-ordered array, with at most one element per day."""
    return sort_array(collect_set(struct("date", value.alias("value")))).value


def _explode_date_gaps(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Explode each row into one row per day, up to but excluding the series' next date.

    ``_stride`` is the number of days to that date and ``_offset`` the days since the original row.
    """
    stride = coalesce(datediff(lead("date").over(series.by_date()), "date"), lit(1))
    return (
        df.withColumn("_stride", stride)
        .withColumn("_offset", explode(sequence(lit(0), col("_stride") - 1)))
        .withColumns(
            {"date": date_add("date", "_offset"), "is_filled": col("_offset") > 0}
        )
    )


def _null_filled_columns(df: DataFrame, series: SeriesSpec) -> list[Column]:
    key_cols = (*series.keys, "date")
    return [
        (
            col(name)
            if name in key_cols
            else when(~col("is_filled"), col(name)).alias(name)
        )
        for name in df.columns
    ]
