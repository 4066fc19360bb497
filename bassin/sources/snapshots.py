"""Snapshot selection for append-only raw tables.

Each snapshot contains the full history, so aggregating across snapshots double-counts
values. Snapshots are selected with a `snapshot_date` filter that is pushed down to the Parquet scan.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bassin.datasets import Dataset
from bassin.ingestion.load_history import LoadHistory
from bassin.sources.tables import has_raw_tables, read_raw
from bassin.storage.warehouse import RAW, Warehouse

# Returns the raw records to process for a given source.
RecordReader = Callable[[Dataset], DataFrame]


class StaleSourcesError(RuntimeError):
    """Raised when a required source fails the freshness check."""


def resolve_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Return `data_dir` if it contains raw tables, otherwise the RAW folder of the warehouse at `data_dir`."""
    return (
        data_dir
        if has_raw_tables(spark, data_dir)
        else Warehouse(spark, data_dir).folder(RAW)
    )


def make_record_reader(
    spark: SparkSession, data_dir: str, snapshots: str = "current"
) -> RecordReader:
    """Build a reader for each source's "current" snapshot or "all" of its snapshots.

    Raw tables written by ingestion have a load history, which determines their current records.
    This keeps a zone on its last complete run even when other zones have newer ones.
    """
    if snapshots not in ("current", "all"):
        raise ValueError(f"snapshots must be 'current' or 'all', not {snapshots!r}")
    folder = resolve_raw_folder(spark, data_dir)
    if snapshots == "all":
        return lambda dataset: read_raw(spark, folder, dataset)
    if (history := LoadHistory(spark, folder)).loads.exists():
        return history.records_in_force
    return lambda dataset: current_snapshot(read_raw(spark, folder, dataset))


def require_fresh(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset], since: date
) -> None:
    """Raise if any source has no snapshot on or after `since`. Builds run on a schedule even if data is late."""
    is_recent = col("snapshot_date") >= since
    if stale := [
        source.name
        for source in datasets
        if read_raw(spark, data_dir, source).filter(is_recent).isEmpty()
    ]:
        raise StaleSourcesError(f"no snapshot since {since} for {', '.join(stale)}")


def latest_snapshot_date(raw_df: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery."""
    return raw_df.select(F.max("snapshot_date")).scalar()


def current_snapshot(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(col("snapshot_date") == latest_snapshot_date(raw_df))


def previous_snapshot(raw_df: DataFrame) -> DataFrame:
    """Return the snapshot before the current one, or no rows if there is only one snapshot."""
    older_df = raw_df.filter(col("snapshot_date") < latest_snapshot_date(raw_df))
    return raw_df.filter(col("snapshot_date") == latest_snapshot_date(older_df))


def snapshot_as_of(raw_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest snapshot on or before `as_of_date`, or no rows if there is none."""
    return current_snapshot(raw_df.filter(col("snapshot_date") <= as_of_date))


def snapshot_dates(raw_df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates, oldest first. Collects at most one row per calendar day."""
    return sorted(
        row.snapshot_date for row in raw_df.select("snapshot_date").distinct().collect()
    )
