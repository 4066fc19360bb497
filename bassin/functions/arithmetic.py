"""Conditional aggregates, and ratios that return null on null input or division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    max_by,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from bassin.functions.columns import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int = 1,
    decimals: int | None = None,
) -> Column:
    """Return `scale * numerator / denominator`, rounded half away from zero if `decimals` is given.

    The numerator is scaled before dividing so that floating-point error does not affect the
    rounding of exact ties such as 23 / 160 = 14.375 %.
    """
    quotient = try_divide(as_column(numerator) * float(scale), denominator)
    return quotient if decimals is None else F.round(quotient, decimals)


def percent_change(
    value: ColumnOrName, base: ColumnOrName, decimals: int | None = None
) -> Column:
    return ratio(
        as_column(value).cast("double") - as_column(base),
        base,
        scale=100,
        decimals=decimals,
    )


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over rows matching the condition, returning null if there are no non-null values."""
    return F.sum(when(condition, as_column(value)))


def wide_sum(value: ColumnOrName) -> Column:
    """Sum integers as decimals so that outliers cannot cause an overflow."""
    return F.sum(as_column(value).cast("decimal(28, 0)"))


def last_loaded_value_where(condition: Column, value: ColumnOrName) -> Column:
    """Return `value` from the matching row with the highest `record_id`, or null if no row matches."""
    return max_by(value, when(condition, col("record_id")))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a small array of non-null values, or null if it is empty."""
    sorted_values = sort_array(values)
    size = array_size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
