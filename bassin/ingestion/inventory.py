"""Read-only inspection of the landing folder."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from bassin.datasets import DATASETS
from bassin.functions.arithmetic import sum_where
from bassin.functions.columns import case_when
from bassin.functions.periods import (
    period_partition_path,
    period_label,
    seconds_between,
)
from bassin.ingestion.files import (
    get_file_outcomes,
    is_eligible,
    explode_records,
    source_name,
    with_file_totals,
    with_records,
)
from bassin.ingestion.landed import LandedFiles
from bassin.models.staging import select_common_fields_by_source
from bassin.operators.frames import create_small_dataframe

# Preview batch size bounds, in files per source. Batches start small and grow while more records are needed.
_FEWEST_FILES_OPENED = 16
_MOST_FILES_OPENED = 4096


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently landed version of each file path."""
    other_columns = [
        column
        for column in versions.columns
        if column not in ("file_path", "landed_at", "file_id")
    ]
    latest_version = F.max(struct("landed_at", "file_id", *other_columns)).alias("live")
    return (
        versions.groupBy("file_path").agg(latest_version).select("file_path", "live.*")
    )


def list_current_files(files: LandedFiles) -> DataFrame:
    """List the latest version of each path in the current folders.

    File contents are reduced to a size and checksum before the shuffle.
    """
    version = struct("landed_at", "file_id", "size_bytes", "text_md5")
    return (
        files.checksums()
        .groupBy("file_path")
        .agg(F.max(version).alias("live"), count("*").alias("versions"))
        .select(
            "file_path",
            source_name(),
            "live.file_id",
            "live.landed_at",
            "live.size_bytes",
            "live.text_md5",
            "versions",
            is_eligible().alias("is_eligible"),
        )
    )


def summarize_load_status(files: LandedFiles, notifications: DataFrame) -> DataFrame:
    """Count each source's files that are loaded, rejected or awaiting notification, with the maximum notification delay."""
    first_notifications = notifications.groupBy("file_id").agg(
        F.min("delivered_at").alias("noticed_at")
    )
    file_outcomes = get_file_outcomes(
        with_records(files.open(files.versions().filter(is_eligible())))
    )
    all_sources = create_small_dataframe(
        notifications.sparkSession,
        [[dataset.name] for dataset in DATASETS],
        "source_name string",
    )
    outcome = col("outcome")
    is_notified = isnotnull("noticed_at")
    is_loaded = is_notified & (outcome == "loaded")
    return (
        file_outcomes.join(first_notifications, "file_id", "left")
        .unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source_name")
        .agg(
            count_if(is_loaded).alias("files_loaded"),
            count_if(is_notified & (outcome == "rejected")).alias("files_rejected"),
            count_if(~is_notified & outcome.isNotNull()).alias("files_waiting"),
            zeroifnull(sum_where(is_loaded, "record_count")).alias("records_loaded"),
            F.max(when(is_loaded, col("noticed_at"))).alias("last_loaded_at"),
            F.max(when(is_loaded, seconds_between("landed_at", "noticed_at"))).alias(
                "max_delay_seconds"
            ),
        )
    )


def preview_records(files: LandedFiles, size: int) -> DataFrame:
    """Return the period, area and main measure of each source's first `size` records.

    Reads the latest uncompressed files in path order until the source has enough records or runs out of files.
    """
    latest_files = get_latest_versions(
        files.versions().filter(is_eligible() & col("file_path").endswith(".json"))
    )
    latest_files = latest_files.select("*", source_name())
    key_columns = ["file_path", "item_number", "source_name"]
    path_cursors = {dataset.name: "" for dataset in DATASETS}
    records_by_source = defaultdict(list)
    batch_size = _FEWEST_FILES_OPENED
    while path_cursors:
        unread_files = latest_files.filter(
            col("file_path") > case_when("source_name", path_cursors)
        )
        file_batch = _limit_per_source(
            unread_files, ["file_path"], batch_size
        ).toArrow()
        splits = with_records(
            files.open(
                latest_files.sparkSession.createDataFrame(
                    file_batch, latest_files.schema
                )
            )
        )
        splits = with_file_totals(
            splits.withColumn("records", F.slice("records", 1, size))
        ).filter("outcome = 'loaded'")
        records = _limit_per_source(
            explode_records(splits, col("items_before")), key_columns, size
        )
        for record in sorted(records.select(*key_columns, "raw_data").collect()):
            records_by_source[record.source_name].append(record)
        last_paths = (
            file_batch.group_by("source_name")
            .aggregate([("file_path", "max")])
            .to_pydict()
        )
        path_cursors = {
            source: path
            for source, path in zip(
                last_paths["source_name"], last_paths["file_path_max"]
            )
            if len(records_by_source[source]) < size
        }
        batch_size = min(4 * batch_size, _MOST_FILES_OPENED)
    preview_rows = [
        record for records in records_by_source.values() for record in records[:size]
    ]
    schema = "file_path string, item_number int, source_name string, raw_data string"
    return select_common_fields_by_source(
        create_small_dataframe(latest_files.sparkSession, preview_rows, schema),
        carry=key_columns,
    )


def period_labels(files: DataFrame, frequencies: Sequence[str]) -> DataFrame:
    """Return each file's archive label and partition path for each frequency."""
    period_structs = [
        struct(
            lit(frequency).alias("frequency"),
            period_label("landed_at", frequency).alias("period_label"),
            period_partition_path("landed_at", frequency).alias("folder_path"),
        )
        for frequency in frequencies
    ]
    return files.select("file_id", inline(array(period_structs)))


def _limit_per_source(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Keep the first `limit` rows per source. Spark applies the rank limit within each task before the shuffle."""
    rank = row_number().over(Window.partitionBy("source_name").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")
