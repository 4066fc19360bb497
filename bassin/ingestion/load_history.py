"""A warehouse's history of file landings, notifications and loads. Reading it does not modify the warehouse."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from bassin.datasets import Dataset, per_source
from bassin.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, lookup_join
from bassin.sources.landing import COLLECTED_PART_PATTERN
from bassin.sources.tables import LOAD_COLUMN, RAW_SCHEMA, table_location
from bassin.storage.parquet import JSON_SCAN_SETTINGS, read_parquet
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Table

_LOADS_SCHEMA = (
    "file_id bigint, file_path string, landed_at timestamp_ntz, source_name string, outcome string, "
    "record_count bigint, last_record_id bigint, loaded_at timestamp_ntz, noticed_at timestamp_ntz, "
    "snapshot_date date, is_dated boolean"
)
_LANDINGS_SCHEMA = "file_id bigint, file_path string, landed_at timestamp_ntz"
_NOTIFICATIONS_SCHEMA = "file_id bigint, message_id bigint, deliveries bigint, first_delivered_at timestamp_ntz"
_TRUNC_UNIT_BY_FREQUENCY = {"monthly": "month", "yearly": "year"}
_ID_BLOCK_BITS = 12


class LoadHistory:
    """Ingestion metadata tables stored alongside the raw tables in `raw_folder`.

    `loads` has one row per processed file version, `landings` one per discovered version, and
    `notices` one per notification message.
    """

    def __init__(self, spark: SparkSession, raw_folder: str):
        self.loads = Table(spark, f"{raw_folder}/load_history", _LOADS_SCHEMA)
        self.landings = Table(spark, f"{raw_folder}/landing_history", _LANDINGS_SCHEMA)
        self.notices = Table(spark, f"{raw_folder}/notice_log", _NOTIFICATIONS_SCHEMA)
        self._raw_folder = raw_folder

    def records(self, dataset: Dataset) -> DataFrame:
        """Read a source's raw table, including the `file_id` and `item_number` lineage columns."""
        schema = f"file_id bigint, item_number int, {RAW_SCHEMA}"
        location = table_location(self._raw_folder, dataset.raw_table)
        return read_parquet(
            self.loads.spark, location, schema, JSON_SCAN_SETTINGS
        ).drop(LOAD_COLUMN)

    def records_in_force(self, dataset: Dataset) -> DataFrame:
        """Return a source's active raw records, meaning those not superseded by a later load.

        A zone's latest collection run supersedes its earlier runs, so a zone whose run failed keeps
        the previous one. Any other file is superseded by a later version of the same path, or by a
        later snapshot that was collected or explicitly dated.
        """
        active_files = self._files_in_force(dataset)
        snapshot_dates, file_count = active_files.agg(
            collect_set("snapshot_date"), count("*")
        ).first()
        file_ids = (
            broadcast(active_files.select("file_id"))
            if file_count <= BROADCAST_ROW_LIMIT
            else active_files.select("file_id")
        )
        records = self.records(dataset).filter(
            col("snapshot_date").isin(snapshot_dates)
        )
        return records.join(file_ids, "file_id", "left_semi").drop(
            "file_id", "item_number"
        )

    def still_in_force(self, df: DataFrame, dataset: Dataset) -> DataFrame:
        """Keep the rows whose `record_id` is still active.

        Uses a range join binned by ID block. A file's IDs are contiguous, so it spans only a few blocks.
        """
        first_id = col("first_id")
        last_id = col("last_record_id")
        record_id = col("record_id")
        blocks = sequence(
            shiftright(first_id, _ID_BLOCK_BITS), shiftright(last_id, _ID_BLOCK_BITS)
        )
        id_ranges = checkpoint(
            self._files_in_force(dataset)
            .filter("record_count > 0")
            .withColumn("first_id", last_id - col("record_count") + 1)
            .select(first_id, last_id, explode(blocks).alias("block"))
        )
        join_condition = (
            shiftright(record_id, _ID_BLOCK_BITS) == col("block")
        ) & record_id.between(first_id, last_id)
        return df.join(broadcast_if_small(id_ranges), join_condition, "left_semi")

    def last_record_id(self) -> int:
        return self.loads.read().agg(zeroifnull(F.max("last_record_id"))).first()[0]

    def _files_in_force(self, dataset: Dataset) -> DataFrame:
        loaded_files = self.loads.read().filter(
            (col("source_name") == dataset.name) & (col("outcome") == "loaded")
        )
        is_collected = isnotnull(_extract_run_date())
        version_key = struct(
            _extract_run_date(),
            when(~is_collected, struct("landed_at", "last_record_id")),
        )
        versioned_files = loaded_files.withColumns(
            {"is_collected": is_collected, "delivery": delivery(), "age": version_key}
        )
        latest_explicit_date = loaded_files.agg(
            F.max(when(col("is_dated"), col("snapshot_date")))
        ).scalar()
        return (
            lookup_join(
                versioned_files,
                versioned_files.groupBy("delivery").agg(F.max("age").alias("newest")),
                ["delivery"],
            )
            .filter(col("age") == col("newest"))
            .filter(
                col("is_collected")
                | ~(col("snapshot_date") < latest_explicit_date).eqNullSafe(True)
            )
        )

    def dating(self, files: DataFrame, snapshot_date: date | None) -> dict[str, Column]:
        """Build the `snapshot_date` and `is_dated` (explicit rather than inferred) columns for files about to be loaded.

        Collected files use their run date, and other files use the `snapshot_date` argument. Without
        either, the date is inferred. A file that relands at a known path starts the snapshot for its
        month (or year, for the census). A file at a new path is a correction or an addition and is
        assigned to the latest preceding snapshot, as is every version of an undated path that first
        landed in a period with no snapshot.
        """
        landing_date = col("landed_at").cast("date")
        explicit_date = coalesce(_extract_run_date(), lit(snapshot_date).cast("date"))
        period = _truncate_to_period(landing_date)
        all_files = self.loads.read().unionByName(
            files.withColumn("snapshot_date", explicit_date), allowMissingColumns=True
        )
        relanding_periods = F.filter(
            "periods", lambda _, index: (index > 0) | (size("days") > 0)
        )
        snapshot_calendars = (
            all_files.filter("outcome = 'loaded'")
            .groupBy("source_name", "file_path")
            .agg(
                collect_set("snapshot_date").alias("days"),
                sort_array(collect_set(when(isnull("snapshot_date"), period))).alias(
                    "periods"
                ),
                when(count_if("is_dated") == 0, F.min(period)).alias("debut"),
            )
            .withColumn("day", explode_outer("days"))
            .withColumn("again", explode_outer(relanding_periods))
            .groupBy("source_name")
            .agg(
                collect_set("day"),
                collect_set(_truncate_to_period(col("day"))),
                F.min(get("periods", 0)),
                sort_array(
                    collect_set(when(isnotnull("again"), struct("again", "debut")))
                ),
            )
        )
        inferred_date = period
        for (
            source,
            known_dates,
            known_periods,
            first_period,
            relandings,
        ) in snapshot_calendars.collect():
            snapshot_dates = known_dates + _find_new_snapshot_periods(
                known_periods, first_period, relandings
            )
            preceding_snapshot_date = array_max(
                F.filter(
                    lit(snapshot_dates).cast("array<date>"),
                    lambda day: day <= landing_date,
                )
            )
            source_snapshot_date = coalesce(
                preceding_snapshot_date, lit(first_period), period
            )
            inferred_date = when(
                col("source_name") == source, source_snapshot_date
            ).otherwise(inferred_date)
        return {
            "snapshot_date": coalesce(explicit_date, inferred_date),
            "is_dated": explicit_date.isNotNull(),
        }


def delivery() -> Column:
    """Return the key for files that are superseded together: a collected part's snapshot folder, otherwise the file path."""
    return regexp_replace("file_path", COLLECTED_PART_PATTERN, "").alias("delivery")


def _extract_run_date() -> Column:
    return regexp_extract("file_path", COLLECTED_PART_PATTERN, 1).try_cast("date")


def _truncate_to_period(date_col: Column) -> Column:
    return per_source(
        lambda dataset: trunc(date_col, _TRUNC_UNIT_BY_FREQUENCY[dataset.frequency])
    )


def _find_new_snapshot_periods(
    known_periods: list[date],
    first_period: date | None,
    relandings: list[tuple[date, date | None]],
) -> list[date]:
    """Return the periods in which a relanded path starts a snapshot, given `known_periods` and this load's `first_period`.

    `relandings` holds sorted (relanding period, first-seen period) pairs. The first-seen period is
    None for an explicitly dated path.
    """
    initial_periods = (
        [first_period]
        if first_period and all(first_period < period for period in known_periods)
        else []
    )
    new_periods = []
    for period, first_seen_period in relandings:
        if first_seen_period is None or first_seen_period in (
            *known_periods,
            *initial_periods,
            *new_periods,
        ):
            new_periods.append(period)
    return new_periods
