"""Checkpointing helpers for operators that make multiple passes over a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from bassin.session import by_default
from bassin.storage.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so that it survives executor loss, and read it back.

    Enables shuffle file cleanup for this write only. Otherwise the files would remain until garbage
    collection, and executor disks would have to hold the shuffle data of all passes at once.
    """
    with by_default(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df)


def numbered(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id that increases within each file, and checkpoint with zstd to keep the text compact."""
    with by_default(df.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        return checkpoint_to_storage(
            df.withColumn(id_col, monotonically_increasing_id())
        )
