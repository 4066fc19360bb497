"""Helpers for the Spark session's Hadoop file systems. This is the only module that accesses the JVM directly."""

from pyspark.sql import SparkSession


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, so it resolves the same way on every node."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.isDirectory(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = _resolve(spark, target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(_resolve(spark, source)[1], path):
        raise OSError(f"cannot move {source} to {target}")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
