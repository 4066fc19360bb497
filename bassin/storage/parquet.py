"""Parquet read and write settings that limit per-task memory, regardless of the caller's session config.

By default, Spark reads 4,096 rows per batch and up to 128 MB of compressed data per task. Neither limit bounds
memory use: JSON compresses by 10x or more, and a single row may hold an entire API page or file.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bassin.session import rebind_to_session, clone_session

# For one JSON record per row: a few hundred thousand rows per task, since a task may have to sort or group them all.
JSON_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
}

# For rows of up to a few megabytes each.
LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# By default, the writer buffers 100 to 10,000 rows before checking their size.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}


def read_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    scan_settings: Mapping[str, str],
) -> DataFrame:
    """Read a Parquet table whose scan uses `scan_settings` in any downstream query plan."""
    return rebind_to_session(
        spark, clone_session(spark, scan_settings).read.schema(schema).parquet(location)
    )
