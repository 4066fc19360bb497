"""Read-only ingestion status, computed from the load history without reading source files or raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    struct,
    to_date,
    when,
    zeroifnull,
)

from bassin.datasets import DATASETS
from bassin.functions.arithmetic import sum_where
from bassin.ingestion.files import FILE_VERSION_COLUMNS, is_eligible, source_name
from bassin.ingestion.load_history import LoadHistory
from bassin.operators.frames import create_small_dataframe

_COUNT_COLUMNS = ("files_loaded", "files_rejected", "records_loaded")


def compute_daily_status(history: LoadHistory) -> DataFrame:
    """Return each source's end-of-day load totals and backlog for every day a version landed or was processed.

    Versions are pre-aggregated by source, landing date and processing date, so the number of rows
    exploded per day is bounded by the date range. The last day's rows give the current state.
    """
    is_loaded = col("outcome") == "loaded"
    status_date = col("status_date")
    version_totals = (
        _get_version_statuses(history)
        .groupBy(
            source_name(),
            to_date("landed_at").alias("landed_on"),
            to_date("handled_at").alias("handled_on"),
        )
        .agg(
            count_if(is_loaded).alias("files_loaded"),
            count_if(col("outcome") == "rejected").alias("files_rejected"),
            F.sum("record_count").alias("records_loaded"),
            count("*").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max(when(is_loaded, struct("handled_at", "file_id", "file_path"))).alias(
                "last"
            ),
        )
    )
    days = (
        version_totals.select(explode(array("landed_on", "handled_on")).alias("day"))
        .agg(collect_set("day"))
        .scalar()
    )
    all_sources = create_small_dataframe(
        version_totals.sparkSession,
        [[dataset.name] for dataset in DATASETS],
        "source_name string",
    )
    is_handled = (col("handled_on") <= status_date).eqNullSafe(True)
    is_waiting = (col("landed_on") <= status_date) & ~is_handled
    last_load = F.max(when(is_handled, col("last")))
    return (
        version_totals.unionByName(all_sources, allowMissingColumns=True)
        .withColumn("days", days)
        .withColumn("status_date", explode("days"))
        .groupBy("status_date", "source_name")
        .agg(
            *(
                zeroifnull(sum_where(is_handled, column)).alias(column)
                for column in _COUNT_COLUMNS
            ),
            zeroifnull(sum_where(is_waiting, "files")).alias("files_waiting"),
            F.min(when(is_waiting, col("first_landed_at"))).alias("oldest_waiting_at"),
            last_load.handled_at.alias("last_loaded_at"),
            last_load.file_path.alias("last_loaded_path"),
        )
    )


def _get_version_statuses(history: LoadHistory) -> DataFrame:
    """Return each file version with its outcome and `handled_at` timestamp.

    For a notified version, this is the later of its landing and its first notification; otherwise it is the load time.
    """
    first_notifications = (
        history.notices.read()
        .groupBy("file_id")
        .agg(F.min("first_delivered_at").alias("delivered_at"))
    )
    landed_and_notified_at = greatest("landed_at", least("noticed_at", "delivered_at"))
    return (
        history.landings.read()
        .join(
            history.loads.read().filter(is_eligible()),
            list(FILE_VERSION_COLUMNS),
            "full",
        )
        .join(first_notifications, "file_id", "left")
        .withColumn(
            "handled_at",
            when(isnull("noticed_at"), col("loaded_at")).otherwise(
                landed_and_notified_at
            ),
        )
    )
