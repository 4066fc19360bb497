"""File ingestion by polling, by notification, or by backfill when no notification arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from bassin.datasets import DATASETS, Dataset
from bassin.functions.json_text import key_count
from bassin.ingestion.files import is_eligible
from bassin.ingestion.inventory import get_latest_versions
from bassin.ingestion.landed import FileFolder, LandedFiles
from bassin.ingestion.raw_store import RawStore
from bassin.models.staging import select_common_fields, type_records
from bassin.operators.frames import union_all
from bassin.operators.joins import lookup_join
from bassin.storage.scratch import checkpoint
from bassin.streaming.runner import start


def ingest_new_files(files: LandedFiles, store: RawStore) -> None:
    """Load all eligible, unprocessed versions. Rejected files are recorded in the history and do not fail the load."""
    store.load(files, files.versions().filter(is_eligible()))


def start_polling_stream(
    files: LandedFiles, store: RawStore, every: str
) -> StreamingQuery:
    """Start polling for new files at the interval `every`. The load history, not the stream, tracks processed files."""
    ticks = (
        store.warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        ticks,
        lambda *_: ingest_new_files(files, store),
        store.warehouse.stream_checkpoint("sweeps"),
        every,
    )


def ingest_announced(
    notifications: DataFrame,
    files: LandedFiles,
    store: RawStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads only the files referenced by `notifications`.

    For a table source, a notification identifies a version by file id. A folder source keeps no old
    versions, so the notification resolves to the current version at its path.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if isinstance(files, FileFolder):
            versions = checkpoint(
                files.versions_at(batch.select("file_path").distinct())
            )
            resolved = lookup_join(
                batch,
                versions.select("file_path", col("file_id").alias("found")),
                ["file_path"],
                "left",
            )
            batch = resolved.withColumn("file_id", coalesce("found", "file_id"))
        else:
            versions = files.versions()
        if every:
            store.note_landed(versions.filter(is_eligible()))
        messages = batch.groupBy("file_id", "message_id").agg(
            count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
        store.log.notices.append_batch(messages, batch_id)
        first_notifications = messages.groupBy("file_id").agg(
            F.min("first_delivered_at").alias("noticed_at")
        )
        store.load(files, versions.join(first_notifications, "file_id"))

    store.note_landed(files.versions().filter(is_eligible()))
    return start(
        notifications,
        process_batch,
        store.warehouse.stream_checkpoint("ingest_announced"),
        every,
    )


def backfill(
    files: LandedFiles, notifications: DataFrame, store: RawStore
) -> DataFrame:
    """Load each eligible file's latest version if it has no notification, and return those versions' load history."""
    notified_ids = notifications.select("file_id").distinct()
    latest_versions = get_latest_versions(files.versions().filter(is_eligible()))
    unnotified_versions = checkpoint(
        latest_versions.join(notified_ids, "file_id", "left_anti")
    )
    store.load(files, unnotified_versions)
    loads = store.history().join(unnotified_versions, "file_id", "left_semi")
    return _with_loaded_record_counts(
        loads.select("file_id", "source_name", "file_path", "outcome"), store
    )


def get_notified_files(store: RawStore) -> DataFrame:
    """Return each notified file with its notification counts and load outcome."""
    outcomes = (
        store.log.notices.read()
        .groupBy("file_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
            F.min("first_delivered_at").alias("first_delivered_at"),
        )
        .join(store.history().select("file_id", "outcome"), "file_id", "left")
        .fillna({"outcome": "missing"})
    )
    return _with_loaded_record_counts(outcomes, store)


def summarize_ingested_versions(store: RawStore) -> DataFrame:
    """Return each eligible version in the load history with its raw record count and the sum of its main measure."""
    measures = union_all(
        select_common_fields(store.records(dataset), dataset, carry=["file_id"])
        for dataset in DATASETS
    )
    totals = measures.groupBy("file_id").agg(
        count("*").alias("records_loaded"), F.sum("main_value").alias("value_sum")
    )
    versions = (
        store.history()
        .filter(is_eligible())
        .select("file_id", "file_path", "source_name", "noticed_at", "outcome")
    )
    return versions.join(totals, "file_id", "left").fillna({"records_loaded": 0})


def get_loaded_records(store: RawStore) -> DataFrame:
    """Return every record in the four raw tables with its file id, field count and unparsed period."""

    def read_dataset_records(dataset: Dataset) -> DataFrame:
        passthrough_columns = [
            "file_id",
            "item_number",
            lit(dataset.name).alias("source_name"),
            col("raw_data").alias("record_json"),
            key_count("raw_data").alias("field_count"),
        ]
        typed = type_records(
            store.records(dataset),
            dataset.only(dataset.period).with_text_periods(),
            carry=passthrough_columns,
        )
        return typed.withColumnRenamed(dataset.period, "period_text")

    return union_all(map(read_dataset_records, DATASETS))


def _with_loaded_record_counts(files: DataFrame, store: RawStore) -> DataFrame:
    """Add `records_loaded`, counted directly from the raw tables to expose missing or duplicated records."""
    counts = (
        union_all(map(store.records, DATASETS))
        .groupBy("file_id")
        .agg(count("*").alias("records_loaded"))
    )
    return files.join(counts, "file_id", "left").fillna({"records_loaded": 0})
