"""Readers for the input tables, each stored as a Parquet file or folder at `<data_dir>/<name>.parquet`.

Ingestion writes raw tables in the same layout, so a warehouse's RAW folder is also a valid `data_dir`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import DATASETS, Dataset
from bassin.operators.frames import union_with_label
from bassin.operators.parallelism import map_concurrently, repartition_for_parsing
from bassin.storage.filesystem import glob, is_folder
from bassin.storage.parquet import JSON_SCAN_SETTINGS, LARGE_ROW_SETTINGS, read_parquet

# Timestamps are UTC values stored as timestamp_ntz, so results do not depend on the session time zone.
RAW_SCHEMA = "record_id bigint, source_file string, loaded_at timestamp_ntz, raw_data string, snapshot_date date"
RESPONSE_SCHEMA = (
    "response_id bigint, source_name string, zone_code string, run_date date, query_year int, page_limit int, "
    "page_offset int, page_number int, attempt int, http_status int, fetched_at timestamp_ntz, body string"
)
FILE_SCHEMA = (
    "file_id bigint, file_path string, landed_at timestamp_ntz, file_text string"
)
NOTIFICATION_SCHEMA = "message_id bigint, file_id bigint, file_path string, event_time timestamp_ntz, delivered_at timestamp_ntz"

SCHEMAS = {
    **{dataset.raw_table: RAW_SCHEMA for dataset in DATASETS},
    "api_responses": RESPONSE_SCHEMA,
    "api_later_responses": RESPONSE_SCHEMA,
    "landed_files": FILE_SCHEMA,
    "file_notices": NOTIFICATION_SCHEMA,
}

_SCAN_SETTINGS = {
    **{dataset.raw_table: JSON_SCAN_SETTINGS for dataset in DATASETS},
    **dict.fromkeys(
        ("api_responses", "api_later_responses", "landed_files"), LARGE_ROW_SETTINGS
    ),
}

# Ingestion partitions raw tables by snapshot_date, then by load number.
LOAD_COLUMN = "load"

# Caps the micro-batch size, which limits how much is reprocessed after a restart.
FILES_PER_BATCH = 10_000

# By default, a file stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_raw_tables(spark: SparkSession, data_dir: str) -> bool:
    return bool(glob(spark, table_location(data_dir, "*_raw")))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(
        spark,
        table_location(data_dir, name),
        _stored_schema(name),
        _SCAN_SETTINGS.get(name, {}),
    ).drop(LOAD_COLUMN)


def read_raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a source's raw records across all snapshots."""
    return read_table(spark, data_dir, dataset.raw_table)


def for_each_source(
    spark: SparkSession, job: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Run `job` concurrently for the four sources and union the results with a leading `source_name` column."""
    results = map_concurrently(spark, job, DATASETS)
    return union_with_label(
        "source_name", {dataset.name: df for dataset, df in zip(DATASETS, results)}
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    location = table_location(data_dir, name)
    if not is_folder(spark, location):
        # A file stream accepts a folder or a glob pattern, but not the path of a single file.
        location = f"{data_dir}/{name}.{{parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(_stored_schema(name)).parquet(location).drop(LOAD_COLUMN)


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a source's raw records as they are loaded."""
    return repartition_for_parsing(
        stream_table(spark, data_dir, dataset.raw_table, files_per_batch), "record_id"
    )


def _stored_schema(name: str) -> str:
    """Append the load column to the schema, as partition columns must come last. It is null for tables without it."""
    return f"{SCHEMAS[name]}, {LOAD_COLUMN} int"
