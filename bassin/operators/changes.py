"""Change detection between two snapshots of a keyed table."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on `keys`, packing their non-key columns into `old` and `new` structs.

    Keys must be unique and non-null on each side. A side's struct is null where that side lacks the key.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*(column for column in df.columns if column not in keys)).alias(name)
        )

    return pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )


def build_change_feed(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    has_changed: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return inserted, updated and deleted rows with their `change_type`. Deleted rows keep their old values.

    Key matching is null-safe. `has_changed` compares the old and new rows for keys present on both sides.
    """
    join_key = struct(*keys).alias("_key")
    old = col("old")
    new = col("new")
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(has_changed(old, new), "update")
    )
    return (
        join_old_and_new(
            old_df.select("*", join_key), new_df.select("*", join_key), ["_key"]
        )
        .select(coalesce(new, old).alias("row"), change_type.alias("change_type"))
        .filter("change_type IS NOT NULL")
        .select("row.*", "change_type")
    )


def rows_differ(
    old: Column,
    new: Column,
    exact_fields: Sequence[str],
    tolerances: Mapping[str, float],
) -> Column:
    """Check whether two rows differ in any of `exact_fields`, or in another field by more than its tolerance."""
    differences = [~old[name].eqNullSafe(new[name]) for name in exact_fields]
    for name, tolerance in tolerances.items():
        differences += [
            old[name].isNull() != new[name].isNull(),
            F.abs(new[name] - old[name]) > tolerance,
        ]
    return reduce(or_, differences)
