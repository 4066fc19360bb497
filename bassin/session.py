"""Spark configuration tuned for these jobs. No setting affects results, and jobs restore any setting they change."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import lru_cache
from uuid import uuid4

from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders each plan for the UI, and again after every AQE update, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Otherwise every sort and aggregation in every task starts by zeroing a 64 MB memory page.
    "spark.buffer.pageSize": "2m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build exceeds the default of 100 codegen cache entries, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets identical stages share one compiled class, regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds classes to its session, and isolation makes every compilation search the session's artifacts.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JIT skips larger methods. Casts of many fields can be fused into one, which then runs three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording Python call sites costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON text compresses about 40x in Parquet, so even a small split takes seconds to parse.
    "spark.sql.files.openCostInBytes": "512k",
    # A row may hold an entire 1 MB file, and the default batch of 4,096 such rows overflows a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Lets partitioned writes with few partitions skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("bassin").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def by_default(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` overridden for a single read or write, without affecting concurrent jobs."""
    return _new_session_with_settings(
        spark, frozenset({**spark.conf.getAll, **settings}.items())
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`. Its files are still read with the original settings."""
    view_name = f"handed_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind `df` to a cloned session so that it is written with `settings`."""
    return rebind_to_session(clone_session(df.sparkSession, settings), df)


@lru_cache(maxsize=32)
def _new_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    # Creating a session monkey-patches `RDD.toDF`, which must stay bound to the caller's session.
    original_to_df = RDD.toDF
    session = spark.newSession()
    RDD.toDF = original_to_df
    for setting, value in settings - session.conf.getAll.items():
        # A session reused by getOrCreate also lists static configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(setting, value)
    return session
