"""Jobs that load landed files into the raw tables of a `warehouse`, inspect them, and export them to other layouts.

Files are read from the `landing` folder if given, otherwise from the `landed_files` table in
`data_dir`. `snapshot_date` sets the collection date for files that this library did not collect.
Pass a trigger interval as `every`, such as "1 minute", to keep an ingestion job running.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import Dataset
from bassin.functions.periods import FREQUENCIES
from bassin.ingestion import inventory, layouts, status, streams
from bassin.ingestion.files import ParsedFiles, is_eligible
from bassin.ingestion.landed import FileFolder, FileTable, LandedFiles
from bassin.ingestion.load_history import LoadHistory
from bassin.ingestion.raw_store import RawStore
from bassin.models.on_demand import Models
from bassin.models.staging import stage
from bassin.sources.tables import for_each_source, read_raw, read_table, stream_table
from bassin.storage.scratch import checkpoint
from bassin.storage.warehouse import RAW, STAGING, Warehouse


def ingest_folder(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    every: str | None = None,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Load each new version of the JSON files in a landing folder into the raw tables, and return all their records."""
    files = FileFolder(spark, landing)
    store = RawStore(Warehouse.at(spark, warehouse), snapshot_date)
    if every:
        streams.start_polling_stream(files, store, every).awaitTermination()
    else:
        streams.ingest_new_files(files, store)
    return streams.get_loaded_records(store)


def ingest_on_notice(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
    landing: str | None = None,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Load each notified file exactly once, even with late or duplicate notifications, and return its outcome."""
    store = RawStore(Warehouse.at(spark, warehouse), snapshot_date)
    _ingest_from_notifications(spark, data_dir, landing, store, every)
    return streams.get_notified_files(store)


def ingest_relanded_files(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    warehouse: str | None = None,
    every: str | None = None,
    closing_sweep: bool = False,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Ingest each notified path from a folder whose files are overwritten in place, and list the versions read.

    If `closing_sweep` is set, a final scan ingests any versions that the notifications missed.
    """
    store = RawStore(Warehouse.at(spark, warehouse), snapshot_date)
    _ingest_from_notifications(spark, data_dir, landing, store, every)
    if closing_sweep:
        streams.ingest_new_files(FileFolder(spark, landing), store)
    return streams.summarize_ingested_versions(store)


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    landing: str | None = None,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Backfill landed files that have no notification and would otherwise never be loaded."""
    store = RawStore(Warehouse.at(spark, warehouse), snapshot_date)
    return streams.backfill(
        _get_landed_files(spark, data_dir, landing),
        read_table(spark, data_dir, "file_notices"),
        store,
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's loaded, rejected and pending file counts and its maximum notification delay."""
    return inventory.summarize_load_status(
        FileTable(spark, data_dir), read_table(spark, data_dir, "file_notices")
    )


def stored_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report a running warehouse's loads and backlog per day and source from its load history (read-only)."""
    return status.compute_daily_status(
        LoadHistory(spark, Warehouse(spark, warehouse).folder(RAW))
    )


def warehouse_status(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Process pending notifications, then report the warehouse's loads and backlog per day and source."""
    store = RawStore(Warehouse.at(spark, warehouse))
    _ingest_from_notifications(spark, data_dir, landing, store)
    return stored_status(spark, store.warehouse.location)


def landed_file_listing(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """List the files in each source's current folder with their size, checksum and ingestion eligibility."""
    return inventory.list_current_files(_get_landed_files(spark, data_dir, landing))


def landed_preview(
    spark: SparkSession, data_dir: str, size: int = 10, landing: str | None = None
) -> DataFrame:
    """Preview each source's first records as typed columns, read directly from the landed files."""
    return inventory.preview_records(_get_landed_files(spark, data_dir, landing), size)


def period_labels(
    spark: SparkSession, data_dir: str, frequencies: Sequence[str] = FREQUENCIES
) -> DataFrame:
    """Return each landed file's archive label and partition path for each collection frequency."""
    return inventory.period_labels(
        FileTable(spark, data_dir).versions(), list(frequencies)
    )


def ndjson_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Export the latest version of each landed file as splittable JSON Lines, and return the output counts."""
    files = _get_landed_files(spark, data_dir, landing)
    export = layouts.JsonLinesExport(Warehouse.at(spark, warehouse))
    latest_files = checkpoint(
        inventory.get_latest_versions(files.versions().filter(is_eligible()))
    )
    export.replace(ParsedFiles.of(files.open(latest_files)))
    return export.counts()


def raw_to_typed_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage all snapshots of the four raw tables, keeping periods as strings, and return control totals per period."""
    target = Warehouse.at(spark, warehouse)

    def stage_and_compute_totals(dataset: Dataset) -> DataFrame:
        typed_df = stage(
            read_raw(spark, data_dir, dataset), dataset.with_text_periods()
        )
        return layouts.compute_control_totals(
            target.replace(STAGING, f"typed_{dataset.name}", typed_df), dataset
        )

    return for_each_source(spark, stage_and_compute_totals)


def year_partitioned_offers(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int = 2023,
    only_that_year: bool = False,
) -> DataFrame:
    """Write the typed offers partitioned by year, and return monthly totals from the `year` partition.

    If `only_that_year` is set, only that partition is overwritten.
    """
    table = layouts.OffersByYear(Warehouse.at(spark, warehouse))
    offers = Models.over(spark, data_dir).stg_offers
    if only_that_year:
        table.replace_year(offers, year)
    else:
        table.replace_all(offers)
    return layouts.compute_monthly_offer_totals(table.read_year(year))


def _get_landed_files(
    spark: SparkSession, data_dir: str, landing: str | None
) -> LandedFiles:
    return FileFolder(spark, landing) if landing else FileTable(spark, data_dir)


def _ingest_from_notifications(
    spark: SparkSession,
    data_dir: str,
    landing: str | None,
    store: RawStore,
    every: str | None = None,
) -> None:
    notifications = stream_table(spark, data_dir, "file_notices")
    streams.ingest_announced(
        notifications, _get_landed_files(spark, data_dir, landing), store, every
    ).awaitTermination()
