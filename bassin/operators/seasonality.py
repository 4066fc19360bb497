"""Estimate seasonal and working-day effects for many monthly time series at once.

The model is multiplicative and is fitted to monthly log differences, where a spike or a
permanent level shift produces only one or two outliers:

    log difference = drift + calendar-month effect + coefficient * change in working days + noise

Calendar-month effects are averaged over a rolling window of years, so the pattern can evolve. Spark collects
each series into one row, bounded in size by the number of months, and each task fits a vectorized batch of series.
The same fit with window functions would sort every row seven times.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    variance,
    when,
    zeroifnull,
)

from bassin.operators.joins import lookup_join
from bassin.storage.scratch import materialize

_EFFECTS = ("seasonal", "calendar", "uncertainty")
_YEAR_OFFSETS = range(-3, 4)
# Exclude log differences more than this many standard deviations from their calendar month's median.
_OUTLIER_LIMIT = 4
# The working-day coefficient is applied only if its absolute t-statistic exceeds this value.
_SIGNIFICANCE_THRESHOLD = 3
# Ratio of a normal variable's standard deviation to the median absolute difference between two draws.
_SIGMA_PER_MEDIAN_GAP = 1.048
_MIN_NOISE = 1e-9
_MIN_YEARLY_PAIRS = 6
_MIN_MONTHS_PER_YEAR = 10
_MIN_MONTHS_FOR_WORKDAYS = 24
_MIN_GROUP_SIZE = 3


def estimate_seasonal_effects(
    observations: DataFrame, series_keys: Sequence[str], holidays: Sequence[date] = ()
) -> DataFrame:
    """Add log-scale `seasonal` and `calendar` effects to a DataFrame with one `value` per series and `month`.

    Working days are Monday to Friday, excluding `holidays`. Rows with null or non-positive values are
    excluded from the fit but still receive effects. `seasonal` is null with less than about a year
    of data, and its variance, `uncertainty`, is null with less than a year and a half.
    """

    @arrow_udf(
        f"array<struct<{', '.join(f'{effect}: double' for effect in _EFFECTS)}>>"
    )
    def fit_effects_udf(months: pa.Array, values: pa.Array) -> pa.Array:
        lengths = months.value_lengths().to_numpy()
        series_ids = np.repeat(np.arange(len(lengths)), lengths)
        layout = _YearMonthGrid(
            series_ids, months.flatten().to_numpy(zero_copy_only=False)
        )
        grids = _fit_effects(
            layout, values.flatten().to_numpy(zero_copy_only=False), holidays
        )
        columns = [pa.array(grid[layout.cells], from_pandas=True) for grid in grids]
        return pa.ListArray.from_arrays(
            np.r_[0, lengths.cumsum()], pa.StructArray.from_arrays(columns, _EFFECTS)
        )

    value_columns = [
        column for column in observations.columns if column not in series_keys
    ]
    return (
        observations.repartition(*series_keys)
        .groupBy(*series_keys)
        .agg(collect_list(struct(*value_columns)).alias("given"))
        .withColumn(
            "fitted",
            fit_effects_udf("given.month", col("given.value").cast("array<double>")),
        )
        .select(*series_keys, inline(arrays_zip("given", "fitted")))
        .select(*series_keys, "given.*", "fitted.*")
    )


def shrink_to_group_mean(effects: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Shrink each seasonal effect towards its group mean and add `own_weight`, the weight of the original estimate.

    The weight is the fraction of the group's variance not explained by noise. A short or noisy
    series therefore follows the group's pattern, while a clearly different one keeps its own.
    """
    effects = materialize(effects)
    seasonal = col("seasonal")
    group_mean = col("common")
    signal_variance = col("variety")
    group_stats = (
        effects.dropna(subset=["seasonal", "uncertainty"])
        .groupBy(*group_keys, "month")
        .agg(
            F.count("*").alias("relatives"),
            avg(seasonal).alias("common"),
            greatest(variance(seasonal) - avg("uncertainty"), lit(0)).alias("variety"),
        )
        .where(col("relatives") >= _MIN_GROUP_SIZE)
    )
    signal_share = zeroifnull(
        try_divide(signal_variance, signal_variance + col("uncertainty"))
    )
    return (
        lookup_join(effects, group_stats, [*group_keys, "month"], "left")
        .withColumn(
            "own_weight",
            when(seasonal.isNull(), 0)
            .when(group_mean.isNull(), 1)
            .otherwise(signal_share),
        )
        .withColumn(
            "seasonal",
            coalesce(
                group_mean + col("own_weight") * (seasonal - group_mean),
                group_mean,
                seasonal,
            ),
        )
        .select(*effects.columns, "own_weight")
    )


class _YearMonthGrid:
    """Layout of 2D arrays with one row per observed (series, year) and one column per calendar month."""

    _KEYS_PER_SERIES = 1 << 20

    def __init__(self, series_ids: np.ndarray, days: np.ndarray):
        year, month = np.divmod(days.astype("datetime64[M]").astype(int), 12)
        keys = series_ids * self._KEYS_PER_SERIES + year
        self._keys, first_indices, row_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self._owners = series_ids[first_indices].repeat(12)
        self.cells = (row_indices, month)
        self.months = (12 * year[first_indices, None] + np.arange(12)).astype(
            "datetime64[M]"
        )

    def later(self, grid: np.ndarray, year_offset: int) -> np.ndarray:
        """Return each cell's value `year_offset` years later, or NaN if it is missing."""
        return (
            pd.DataFrame(grid, self._keys).reindex(self._keys + year_offset).to_numpy()
        )

    def around(self, grid: np.ndarray) -> np.ndarray:
        return np.stack(
            [self.later(grid, year_offset) for year_offset in _YEAR_OFFSETS]
        )

    def steps(self, grid: np.ndarray) -> np.ndarray:
        return np.diff(grid, prepend=self.later(grid, -1)[:, -1:])

    def per_series(self, grid: np.ndarray, statistic: str) -> np.ndarray:
        return (
            pd.Series(grid.ravel())
            .groupby(self._owners)
            .transform(statistic)
            .to_numpy()
            .reshape(grid.shape)
        )


def _fit_effects(
    layout: _YearMonthGrid, values: np.ndarray, holidays: Sequence[date]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_values = np.full(layout.months.shape, np.nan)
    log_values[layout.cells] = np.log(np.where(values > 0, values, np.nan))
    log_workdays = _log_workdays(layout.months, holidays)
    with np.errstate(divide="ignore", invalid="ignore"):
        log_diff, noise_std = _remove_outliers(layout, layout.steps(log_values))
        workday_diff = np.where(np.isnan(log_diff), np.nan, layout.steps(log_workdays))
        mean_log_diff, sample_counts = _mean_and_count(layout.around(log_diff), axis=0)
        mean_workday_diff, _ = _mean_and_count(layout.around(workday_diff), axis=0)
        workday_coef = _significant_slope(
            layout, log_diff - mean_log_diff, workday_diff - mean_workday_diff
        )
        seasonal = _yearly_pattern(mean_log_diff - workday_coef * mean_workday_diff)
        return (
            seasonal,
            workday_coef * log_workdays,
            noise_std**2 / sample_counts.mean(axis=1, keepdims=True),
        )


def _log_workdays(months: np.ndarray, holidays: Sequence[date]) -> np.ndarray:
    """Return the log ratio of working days to 5/7 of the month's days. The seasonal effect captures month length."""
    start = months.astype("datetime64[D]")
    end = (months + 1).astype("datetime64[D]")
    workdays = np.busday_count(start, end, holidays=list(holidays)).clip(min=1)
    return np.log(workdays / ((end - start).astype(int) * 5 / 7))


def _remove_outliers(
    layout: _YearMonthGrid, log_diff: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log differences with outliers set to NaN, and each series' year-to-year noise standard deviation.

    Even-sized samples are padded with a zero, so the median of two conflicting values favours the smaller change.
    """
    abs_yoy_change = np.abs(log_diff - layout.later(log_diff, -1))
    noise_std = (
        _SIGMA_PER_MEDIAN_GAP * layout.per_series(abs_yoy_change, "median") + _MIN_NOISE
    )
    noise_std[layout.per_series(abs_yoy_change, "count") < _MIN_YEARLY_PAIRS] = np.nan
    window_values = layout.around(log_diff)
    count = np.isfinite(window_values).sum(axis=0, keepdims=True)
    sorted_values = np.sort(
        np.concatenate([window_values, np.where(count % 2, np.nan, 0)]), axis=0
    )
    median = np.take_along_axis(sorted_values, count // 2, axis=0)[0]
    return (
        np.where(
            np.abs(log_diff - median) > _OUTLIER_LIMIT * noise_std, np.nan, log_diff
        ),
        noise_std,
    )


def _significant_slope(
    layout: _YearMonthGrid, response: np.ndarray, regressor: np.ndarray
) -> np.ndarray:
    """Return each series' least-squares slope, or 0 if it is not significant after accounting for 12 monthly means."""
    x = regressor
    y = response
    count = layout.per_series(response, "count")
    xx, xy, yy = (
        layout.per_series(product, "sum") for product in (x * x, x * y, y * y)
    )
    r2 = xy**2 / (xx * yy)
    is_significant = (count >= _MIN_MONTHS_FOR_WORKDAYS) & (
        r2 * (count - 13) > _SIGNIFICANCE_THRESHOLD**2 * (1 - r2)
    )
    return np.where(is_significant, xy / xx, 0)


def _yearly_pattern(monthly_diff: np.ndarray) -> np.ndarray:
    """Remove drift from each year's monthly differences and accumulate them into log effects whose factors average 1."""
    drift, month_counts = _mean_and_count(monthly_diff, axis=1)
    log_effects = np.nancumsum(monthly_diff - drift[:, None], axis=1)
    log_effects[month_counts < _MIN_MONTHS_PER_YEAR] = np.nan
    return log_effects - np.log(np.exp(log_effects).mean(axis=1, keepdims=True))


def _mean_and_count(values: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    count = np.isfinite(values).sum(axis)
    return np.nansum(values, axis) / count, count
