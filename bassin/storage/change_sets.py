"""Merge-on-read support: combine a table's last full write with the change feeds committed after it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct


def to_change_set(change_feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `_key` struct to a change feed so readers can apply it without knowing the key columns in advance."""
    return change_feed.withColumn("_key", struct(*keys))


def build_merge_query(
    spark: SparkSession, base_path: str, change_set_paths: Sequence[str]
) -> str:
    """Build SQL, usable in a catalog view, that applies change sets (oldest first) to the Parquet at `base_path`."""
    columns = ", ".join(spark.read.parquet(base_path).columns)
    keys = ", ".join(
        f"earlier.{name}"
        for name in spark.read.parquet(change_set_paths[0]).select("_key.*").columns
    )
    query = f"SELECT {columns} FROM parquet.`{base_path}`"
    for path in change_set_paths:
        query = f"""
            SELECT * FROM ({query}) AS earlier ANTI JOIN parquet.`{path}` ON _key = struct({keys})
            UNION ALL
            SELECT {columns} FROM parquet.`{path}` WHERE change_type != 'delete'"""
    return query
