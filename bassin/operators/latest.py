"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from bassin.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    by: ColumnOrName = "record_id",
) -> DataFrame:
    """Return each key with the `value_columns` of its row with the highest `by`, which must be unique within a key.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *(max_by(column, by).alias(column) for column in value_columns)
    )
