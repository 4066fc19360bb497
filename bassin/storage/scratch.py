"""Intermediate results that outlive any executor, kept in the folder named by `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bassin.session import is_single_machine, with_session_settings
from bassin.storage.parquet import LARGE_ROW_OPTIONS, LARGE_ROW_SETTINGS, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only single-machine sessions fall back to a temp folder if it is unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bassin-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows to avoid recomputation and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame to Parquet so that downstream reads can prune columns."""
    spark = df.sparkSession
    location = scratch_folder(spark, "rows")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_large_rows(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use small read and write batches for rows that hold an entire API page or file."""
    spark = df.sparkSession
    location = scratch_folder(spark, "rows")
    with_session_settings(df, LARGE_ROW_SETTINGS).write.options(
        **LARGE_ROW_OPTIONS
    ).parquet(location)
    return read_parquet(spark, location, df.schema, LARGE_ROW_SETTINGS)
