"""Ordered window functions that scale to groups of any size.

A standard window sorts each group in a single task. Here rows are range-partitioned into slices and
the window runs within each slice. A group that crosses a slice boundary receives one carry-over
value from the preceding slices. There are fewer carry-over values than slices, so they are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from bassin.functions.columns import ColumnOrName
from bassin.storage.scratch import checkpoint

SortOrder = Sequence[ColumnOrName]


def with_running_total(
    df: DataFrame,
    name: str,
    weight: ColumnOrName,
    order_by: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row. `weight` must be non-null."""
    preceding_slices = _across_slices_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    sliced_df = _with_carry(
        df,
        within,
        order_by,
        summary=F.sum(weight),
        carry=F.sum("_summary").over(preceding_slices),
    )
    slice_running_total = F.sum(weight).over(
        _within_slice_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced_df.select(
        *df.columns, (zeroifnull("_carry") + slice_running_total).alias(name)
    )


def with_position(
    df: DataFrame, name: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, name, lit(1), order_by, within)


def with_previous(
    df: DataFrame,
    name: str,
    column: str,
    order_by: SortOrder,
    within: Sequence[str] = (),
    slice_above: int = 1_000_000,
) -> DataFrame:
    """Add `column` lagged by one row within each group, or null for the group's first row.

    Only groups with more than `slice_above` rows are sliced. The rest use a standard window, which needs one shuffle.
    """
    keyed_df = checkpoint(df).withColumn("_group", _group(within))
    group_sizes = keyed_df.groupBy("_group").count()
    # Small enough to broadcast: by default, there is at most one large group per million rows.
    large_groups = group_sizes.filter(col("count") > slice_above).select("_group")
    standard_lag = (
        lag(column)
        .over(Window.partitionBy(*within or ["_group"]).orderBy(*order_by))
        .alias(name)
    )
    if large_groups.isEmpty():
        return keyed_df.select(*df.columns, standard_lag)
    carry = lag("_summary").over(_across_slices_window())
    large_group_rows = keyed_df.join(
        broadcast(large_groups), "_group", "left_semi"
    ).drop("_group")
    sliced_df = _with_carry(
        large_group_rows, within, order_by, summary=max_by(column, "_row"), carry=carry
    )
    window = _within_slice_window()
    sliced_lag = when(row_number().over(window) == 1, col("_carry")).otherwise(
        lag(column).over(window)
    )
    small_group_rows = keyed_df.join(broadcast(large_groups), "_group", "left_anti")
    return small_group_rows.select(*df.columns, standard_lag).unionByName(
        sliced_df.select(*df.columns, sliced_lag.alias(name))
    )


def _group(within: Sequence[str]) -> Column:
    return struct(*within or [lit(0)])


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy("_group", "_slice").orderBy("_row")


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _with_carry(
    df: DataFrame,
    within: Sequence[str],
    order_by: SortOrder,
    summary: Column,
    carry: Column,
) -> DataFrame:
    """Range-partition into sorted slices and add `_carry`: `carry` applied to the `summary` of a group's preceding slices."""
    sliced_df = checkpoint(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .select(
            "*",
            _group(within).alias("_group"),
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    carry_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(summary.alias("_summary"))
        .select("_group", "_slice", carry.alias("_carry"))
        .filter("_carry IS NOT NULL")
    )
    return sliced_df.join(broadcast(carry_df), ["_group", "_slice"], "left")
