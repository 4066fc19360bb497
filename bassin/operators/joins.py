"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, struct

from bassin.operators.frames import unique_column_name

# Maximum row count for an explicit broadcast: tens of megabytes for narrow rows.
BROADCAST_ROW_LIMIT = 500_000

_SALT_BUCKETS = 32


def lookup_join(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension with one row per key, using null-safe key matching.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits skewed partitions, but only if both sides come directly from a shuffle whose partitioning
    no downstream operator relies on. Joining on a struct of the keys guarantees this, even if one
    side was just aggregated by the same keys.
    """
    key_name = unique_column_name(fact_df, "_key")
    join_key = struct(*keys).alias(key_name)
    value_columns = [column for column in dimension_df.columns if column not in keys]
    return (
        fact_df.select("*", join_key)
        .join(dimension_df.select(join_key, *value_columns), key_name, how)
        .drop(key_name)
    )


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small, to avoid shuffling the wide side."""
    return broadcast(df) if df.count() <= row_limit else df


def salted_lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    salt_from: str,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Inner join facts to a materialized dimension in a stateful stream, where AQE is unavailable.

    A dimension too large to broadcast is replicated once per salt bucket, and each key's facts are
    distributed across the buckets by the hash of `salt_from`.
    """
    if dimension_df.count() <= row_limit:
        return fact_df.join(broadcast(dimension_df), list(keys))
    replicated_df = dimension_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(salt_from), lit(_SALT_BUCKETS)))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
