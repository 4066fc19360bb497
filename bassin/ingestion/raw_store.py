"""The four append-only raw tables of a warehouse."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, lit, struct, when

from bassin.datasets import DATASETS, Dataset
from bassin.functions.periods import to_utc_ntz
from bassin.ingestion.files import FILE_VERSION_COLUMNS, ParsedFiles, explode_records
from bassin.ingestion.landed import LandedFiles
from bassin.ingestion.load_history import LoadHistory, delivery
from bassin.operators.joins import BROADCAST_ROW_LIMIT, lookup_join
from bassin.operators.ordering import with_running_total
from bassin.operators.parallelism import run_concurrently
from bassin.session import with_session_settings
from bassin.sources.tables import LOAD_COLUMN, table_location
from bassin.storage.filesystem import glob, make_folder, move
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Commit
from bassin.storage.warehouse import RAW, Warehouse

_FILE_KEY_COLUMNS = ["file_id", "file_path"]

# Concurrent writers let a task keep one file open per source and snapshot, which avoids a sort before the write.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass
class RawStore:
    """Loads each file version exactly once, across jobs and reruns.

    Each load is limited to roughly `bytes_per_load` of files. It writes records to a staging directory,
    commits to the load history, then moves the records into the raw tables, so plain Parquet readers
    and streams see only committed data. A load that fails before the commit is never read; one that
    fails after it is completed by the next load. Only one writer may run at a time.

    `snapshot_date` is the default collection date for files that do not specify one.
    """

    warehouse: Warehouse
    snapshot_date: date | None = None
    bytes_per_load: int = 256 << 30

    def __post_init__(self):
        self.data_dir = self.warehouse.folder(RAW)
        self._spark = self.warehouse.spark
        self.log = LoadHistory(self._spark, self.data_dir)
        for dataset in DATASETS:
            make_folder(self._spark, self._location(dataset))

    def history(self) -> DataFrame:
        """Return one row per processed file version, with its `outcome`: loaded, rejected or ignored."""
        return self.log.loads.read()

    def records(self, dataset: Dataset) -> DataFrame:
        return self.log.records(dataset)

    def register(self, dataset: Dataset) -> DataFrame:
        """Show a loaded raw table to SQL with its records as variants, as in `SELECT raw_data:nb_alloc::int`."""
        columns = "record_id, snapshot_date, source_file, loaded_at, try_parse_json(raw_data) AS raw_data"
        query = f"SELECT {columns} FROM parquet.`{self._location(dataset)}`"
        return self.warehouse.replace_view(RAW, dataset.raw_table, query)

    def note_landed(self, versions: DataFrame) -> None:
        """Record newly landed file versions so that the status reports them as waiting until they are processed."""
        self.log.landings.append(
            versions.select(*FILE_VERSION_COLUMNS).join(
                self.log.landings.read(), _FILE_KEY_COLUMNS, "left_anti"
            )
        )

    def load(self, files: LandedFiles, versions: DataFrame) -> None:
        """Append the records of the `versions` not yet in the load history, without opening any other file.

        The optional `noticed_at` column is recorded in the history.
        """
        if commits := self.log.loads.commits():
            self._publish(commits[-1])
            versions = versions.join(
                self.log.loads.read(commits), _FILE_KEY_COLUMNS, "left_anti"
            )
        if "noticed_at" not in versions.columns:
            versions = versions.withColumn(
                "noticed_at", lit(None).cast("timestamp_ntz")
            )
        for batch in self._batches(checkpoint(versions)):
            self._load_batch(
                ParsedFiles.of(files.open(batch)),
                batch.select(*_FILE_KEY_COLUMNS, "noticed_at"),
            )

    def _batches(self, versions: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of versions in landing order. A snapshot's part files share a batch to avoid partial loads."""
        total_bytes = versions.agg(F.sum("size_bytes")).first()[0]
        if total_bytes is None:
            return
        if total_bytes <= self.bytes_per_load:
            yield versions
            return
        is_part_file = delivery() != col("file_path")
        keyed = versions.withColumn(
            "unit", struct(delivery(), when(~is_part_file, col("file_id")))
        )
        load_units = keyed.groupBy("unit").agg(
            F.max("landed_at").alias("landed_at"), F.sum("size_bytes").alias("bytes")
        )
        end_offsets = with_running_total(
            load_units, "end", "bytes", ["landed_at", "unit"]
        )
        batch_ids = end_offsets.select(
            "unit",
            floor((col("end") - col("bytes")) / self.bytes_per_load).alias("batch"),
        )
        batched_versions = checkpoint(lookup_join(keyed, batch_ids, ["unit"]))
        for (batch_id,) in (
            batched_versions.select("batch")
            .distinct()
            .orderBy("batch")
            .toLocalIterator()
        ):
            yield batched_versions.filter(col("batch") == batch_id)

    def _load_batch(self, parsed: ParsedFiles, notifications: DataFrame) -> None:
        """Load one batch, assigning record ids in landing order so that a late correction supersedes the original."""
        commit = Commit.new(self.log.loads.next_version())
        totals = parsed.totals()
        loaded_count = when(col("outcome") == "loaded", col("piece_records")).otherwise(
            0
        )
        running_totals, date_columns, n_pieces, last_record_id = run_concurrently(
            self._spark,
            lambda: with_running_total(
                totals,
                "end",
                loaded_count,
                ["landed_at", "file_path", "file_id", "piece"],
            ),
            lambda: self.log.dating(totals, self.snapshot_date),
            parsed.pieces.count,
            self.log.last_record_id,
        )
        now = to_utc_ntz(lit(datetime.now(UTC)))
        pieces = running_totals.withColumns(
            {**date_columns, "end": col("end") + last_record_id, "loaded_at": now}
        )
        records = _build_raw_rows(
            parsed.beside_records(
                broadcast(pieces) if n_pieces <= BROADCAST_ROW_LIMIT else pieces
            )
        )
        with_session_settings(records, _CONCURRENT_WRITERS_CONF).write.parquet(
            self._unpublished(commit), partitionBy=["source_name", "snapshot_date"]
        )
        by_file = pieces.groupBy(
            pieces.drop("piece", "piece_records", "items_before", "end").columns
        )
        self.log.loads.write(
            by_file.agg(F.max("end").alias("last_record_id")).join(
                notifications, _FILE_KEY_COLUMNS
            ),
            commit,
        )
        self._publish(commit)

    def _publish(self, commit: Commit) -> None:
        for dataset in DATASETS:
            for folder in glob(
                self._spark,
                f"{self._unpublished(commit)}/source_name={dataset.name}/snapshot_date=*",
            ):
                snapshot_partition = folder.rsplit("/", 1)[1]
                move(
                    self._spark,
                    folder,
                    f"{self._location(dataset)}/{snapshot_partition}/{LOAD_COLUMN}={commit.version}",
                )

    def _unpublished(self, commit: Commit) -> str:
        return f"{self.data_dir}/incoming/{commit.folder_name}"

    def _location(self, dataset: Dataset) -> str:
        return table_location(self.data_dir, dataset.raw_table)


def _build_raw_rows(pieces: DataFrame) -> DataFrame:
    return explode_records(pieces, col("items_before")).select(
        expr("end - piece_records - items_before + item_number").alias("record_id"),
        col("file_path").alias("source_file"),
        "loaded_at",
        "raw_data",
        "file_id",
        "item_number",
        "source_name",
        "snapshot_date",
    )
