"""Readers for landed files, backed by either a filesystem folder or a table that stores every file version.

Listing and reading are separate steps, so a job only reads the contents of the versions it still needs.
"""

import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, Protocol

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    md5,
    octet_length,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bassin.datasets import DATASETS
from bassin.functions.periods import to_utc_ntz
from bassin.functions.plain_json import extract_record_lines
from bassin.ingestion.files import in_current_folder
from bassin.ingestion.pieces import LINES, RECORDS_LAYOUT, FileSplit, compute_splits
from bassin.operators.frames import create_small_dataframe
from bassin.operators.joins import BROADCAST_ROW_LIMIT
from bassin.operators.parallelism import repartition_for_parsing
from bassin.sources.tables import read_table
from bassin.storage.filesystem import qualify_location
from bassin.storage.folder import Folder

_FILE_METADATA_SCHEMA = "file_path string, size_bytes bigint, modified bigint"
_FILE_VERSION_SCHEMA = (
    f"file_id bigint, landed_at timestamp_ntz, {_FILE_METADATA_SCHEMA}"
)
_SPLIT_SCHEMA = "struct<number: int, layout: string, start: bigint, stop: bigint>"

# Estimated size of a table row, used when a load has a byte limit. Measuring the actual size would require reading it.
_TABLE_ROW_BYTES = 1 << 20

_MAX_RECORD_BYTES = 512 << 20
_CORRUPT_FILE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error, ValueError)
_ROWS_PER_BATCH, _TEXT_PER_BATCH = 4096, 4 << 20


class LandedFiles(Protocol):
    def versions(self) -> DataFrame:
        """List each version's `file_id`, `file_path`, `landed_at` and `size_bytes` without reading its contents."""

    def open(self, versions: DataFrame) -> DataFrame:
        """Read the `file_text` of the given `versions`, one row per split (`piece`), with a `layout` for multi-split files.

        Null text rejects the file. `is_gone` on any split means the file was overwritten or deleted after listing.
        """

    def checksums(self) -> DataFrame:
        """Return the versions in the current folders with the `size_bytes` and `text_md5` of their decompressed text."""


class FileTable:
    """Landed files backed by the `landed_files` table in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._read = partial(read_table, spark, data_dir, "landed_files")

    def versions(self) -> DataFrame:
        return (
            self._read()
            .drop("file_text")
            .withColumn("size_bytes", lit(_TABLE_ROW_BYTES).cast("bigint"))
        )

    def open(self, versions: DataFrame) -> DataFrame:
        """Read the given versions, pushing their ID range down to the scan.

        The join only shuffles file text when there are too many IDs to broadcast.
        """
        min_id, max_id, file_count = versions.agg(
            F.min("file_id"), F.max("file_id"), count("*")
        ).first()
        file_ids = (
            broadcast(versions.select("file_id"))
            if file_count <= BROADCAST_ROW_LIMIT
            else versions.select("file_id")
        )
        files = (
            self._read()
            .where(col("file_id").between(min_id, max_id))
            .join(file_ids, "file_id", "left_semi")
        )
        single_split_columns = {
            "piece": lit(0),
            "layout": lit(None).cast("string"),
            "is_gone": lit(False),
        }
        return repartition_for_parsing(files, "file_id").withColumns(
            single_split_columns
        )

    def checksums(self) -> DataFrame:
        checksum_columns = {
            "size_bytes": octet_length("file_text").cast("bigint"),
            "text_md5": md5("file_text"),
        }
        return (
            self._read()
            .where(in_current_folder())
            .withColumns(checksum_columns)
            .drop("file_text")
        )


class FileFolder:
    """Landed files in the current folders under `landing`, where files are overwritten in place.

    A version is identified by its path, size and modification time. Tasks list and read the files
    directly, because Spark's file sources skip names that start with `_` or `.`, and its streaming
    sources skip paths they have already seen. Files are parsed in splits of about `piece_bytes`.
    """

    def __init__(self, spark: SparkSession, landing: str, piece_bytes: int = 4 << 20):
        self._spark = spark
        self._location = qualify_location(spark, landing)
        self._piece_bytes = piece_bytes

    def versions(self) -> DataFrame:
        folders = create_small_dataframe(
            self._spark,
            ([f"raw/{dataset.name}/current"] for dataset in DATASETS),
            "file_path string",
        )
        entries = self._in_tasks(
            folders, partial(_entries, recursive=False), _FILE_METADATA_SCHEMA
        )
        return _with_version_columns(
            self._in_tasks(self._dealt(entries), _list_files, _FILE_METADATA_SCHEMA)
        )

    def versions_at(self, paths: DataFrame) -> DataFrame:
        """Look up the current version, if any, of each `file_path` without listing any folders."""
        return _with_version_columns(
            self._in_tasks(
                self._dealt(paths.select("file_path")),
                _resolve_notified_file,
                _FILE_METADATA_SCHEMA,
            )
        )

    def open(self, versions: DataFrame) -> DataFrame:
        """Read the given versions as splits.

        A large file's splits are planned by one task and read in parallel. A gzip file is read by a single task.
        """
        files = versions.select(StructType.fromDDL(_FILE_VERSION_SCHEMA).names)
        is_splittable = (col("size_bytes") > self._piece_bytes) & ~col(
            "file_path"
        ).endswith(".gz")
        planned_splits = self._in_tasks(
            self._dealt(files.where(is_splittable)),
            partial(_plan_file_splits, self._piece_bytes),
            f"{_FILE_VERSION_SCHEMA}, share {_SPLIT_SCHEMA}",
        )
        read_plan = planned_splits.unionByName(
            files.where(~is_splittable), allowMissingColumns=True
        )
        schema = f"{_FILE_VERSION_SCHEMA}, piece int, layout string, file_text string, is_gone boolean"
        splits = self._in_tasks(
            self._dealt(read_plan), partial(_read_splits, self._piece_bytes), schema
        )
        return splits.drop("size_bytes", "modified")

    def checksums(self) -> DataFrame:
        return self._in_tasks(
            self._dealt(self.versions()),
            _compute_checksum,
            f"{_FILE_VERSION_SCHEMA}, text_md5 string",
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to a fixed count. Rows are tiny but expensive to process, so Spark must not coalesce by size."""
        return df.repartition(self._spark.sparkContext.defaultParallelism)

    def _in_tasks(
        self,
        df: DataFrame,
        process_row: Callable[[Folder, dict], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        location = self._location
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder, results, n_chars = Folder(location), [], 0
            for result in (
                result
                for batch in batches
                for row in batch.to_pylist()
                for result in process_row(folder, row)
            ):
                results.append(result)
                n_chars += len(result.get("file_text") or "")
                if len(results) >= _ROWS_PER_BATCH or n_chars >= _TEXT_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(
                        _with_plain_records(results), arrow_schema
                    )
                    results, n_chars = [], 0
            yield pa.RecordBatch.from_pylist(_with_plain_records(results), arrow_schema)

        return df.mapInArrow(process_partition, schema)


def _with_plain_records(rows: list[dict]) -> list[dict]:
    """Convert each row whose `file_text` needs no further parsing to `RECORDS_LAYOUT`, leaving the rest unchanged."""
    record_lines = extract_record_lines(
        None if row.get("layout") == LINES else row.get("file_text") for row in rows
    )
    return [
        {**row, "layout": RECORDS_LAYOUT, "file_text": lines} if lines else row
        for row, lines in zip(rows, record_lines)
    ]


def _with_version_columns(file_metadata: DataFrame) -> DataFrame:
    landed_at = to_utc_ntz(timestamp_micros(expr("modified div 1000")))
    return file_metadata.select(
        xxhash64(*file_metadata.columns).alias("file_id"),
        landed_at.alias("landed_at"),
        "*",
    )


def _build_file_metadata(path: str, status: FileInfo) -> dict:
    return {"file_path": path, "size_bytes": status.size, "modified": status.mtime_ns}


def _entries(folder: Folder, parent: dict, recursive: bool) -> Iterator[dict]:
    return (
        _build_file_metadata(*entry)
        for entry in folder.entries(parent["file_path"], recursive)
    )


def _list_files(folder: Folder, entry: dict) -> Iterator[dict]:
    """Yield the entry if it is a file, or all files under it if it is a folder (indicated by a null size)."""
    entries = (
        _entries(folder, entry, recursive=True)
        if entry["size_bytes"] is None
        else [entry]
    )
    return (metadata for metadata in entries if metadata["size_bytes"] is not None)


def _resolve_notified_file(folder: Folder, notice: dict) -> Iterator[dict]:
    """Yield the notified file's metadata if it exists. Non-canonical paths are ignored to prevent path traversal."""
    path = notice["file_path"]
    if "\0" not in path and all(
        segment not in ("", ".", "..") and len(segment.encode()) < 256
        for segment in path.split("/")
    ):
        if (status := folder.status(path)).type == FileType.File:
            yield _build_file_metadata(path, status)


@contextmanager
def _open_decompressed(folder: Folder, path: str) -> Iterator[BinaryIO]:
    with folder.open(path) as file:
        yield gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file


def _plan_file_splits(piece_bytes: int, folder: Folder, version: dict) -> list[dict]:
    try:
        with folder.open(version["file_path"]) as stream:
            return [
                {**version, "share": split._asdict()}
                for split in compute_splits(stream, piece_bytes, stream.size())
            ]
    except FileNotFoundError:
        return []


def _read_splits(piece_bytes: int, folder: Folder, version: dict) -> Iterator[dict]:
    """Yield one row per split. Corrupt gzip, invalid UTF-8 or an oversized record rejects the file.

    A deleted or overwritten file is flagged `is_gone`. Any other read error fails the task.
    """
    path, read_succeeded = version["file_path"], True
    try:
        with _open_decompressed(folder, path) as stream:
            for split in (
                [FileSplit(**version["share"])]
                if version["share"]
                else compute_splits(stream, piece_bytes)
            ):
                text = split.read(stream, _MAX_RECORD_BYTES).decode()
                yield {
                    **version,
                    "piece": split.number,
                    "layout": split.layout,
                    "file_text": text,
                    "is_gone": False,
                }
    except (FileNotFoundError, *_CORRUPT_FILE_ERRORS):
        read_succeeded = False
    is_stale = (
        not _build_file_metadata(path, folder.status(path)).items() <= version.items()
    )
    if is_stale or not read_succeeded:
        yield {**version, "piece": -1, "is_gone": is_stale}


def _compute_checksum(folder: Folder, version: dict) -> Iterator[dict]:
    digest, size = hashlib.md5(), 0
    try:
        with _open_decompressed(folder, version["file_path"]) as stream:
            while block := stream.read(1 << 20):
                digest.update(block)
                size += len(block)
    except (FileNotFoundError, *_CORRUPT_FILE_ERRORS):
        yield {**version, "size_bytes": None}
    else:
        yield {**version, "size_bytes": size, "text_md5": digest.hexdigest()}
