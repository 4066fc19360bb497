"""Compare and merge the snapshots of a raw table."""

from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_position,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from bassin.datasets import BENEFITS, OFFERS
from bassin.functions.arithmetic import last_loaded_value_where, ratio
from bassin.models.staging import stage
from bassin.operators.changes import join_old_and_new
from bassin.operators.latest import latest_per_key
from bassin.operators.parallelism import repartition_for_parsing
from bassin.sources.snapshots import snapshot_dates
from bassin.vocabulary import OFFER_RECORD_KEY, TERRITORY_MONTH_KEY

MERGED_OFFERS_SCHEMA = (
    "date date, code_departement string, type_d_offre_d_emploi string, type_d_emploi string, qualification string, "
    "nombre_d_offres_d_emploi bigint, first_snapshot date, last_snapshot date, revisions int, "
    "figures array<struct<snapshot_date: date, figure: bigint>>"
)
SNAPSHOT_EXTENT_SCHEMA = "snapshot_date date, row_count bigint, last_record_id bigint"

_DAYS_PER_MASK = 62


def deduplicate_raw_records(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct `raw_data` payload, with when and how often it was loaded.

    The payload is shuffled once, after a map-side combine. Snapshots are counted with bitmasks,
    because a distinct count would shuffle it twice and `collect_set` would force a sort.
    """
    dates = _get_snapshot_dates(raw_df)
    snapshot_date = col("snapshot_date")

    def count_snapshots(date_batch: tuple[date, ...]) -> Column:
        position = array_position(lit(list(date_batch)), snapshot_date)
        return bit_count(
            bit_or(when(position > 0, F.pow(2, position).cast("bigint")).otherwise(0))
        )

    return (
        repartition_for_parsing(raw_df, "record_id")
        .groupBy("raw_data")
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.min(snapshot_date).alias("first_snapshot"),
            F.max(snapshot_date).alias("last_snapshot"),
            sum(map(count_snapshots, batched(dates, _DAYS_PER_MASK)))
            .cast("bigint")
            .alias("snapshots"),
            count("*").alias("copies"),
            (F.max(snapshot_date) == dates[-1]).alias("is_current"),
        )
    )


def diff_latest_offer_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the offer counts added, removed or revised in the latest snapshot, using the last loaded record per key."""
    dates = _get_snapshot_dates(raw_df)[-2:]
    snapshot_date = col("snapshot_date")
    old, new = col("old"), col("new")
    return (
        _parse_offer_records(raw_df.filter(snapshot_date >= dates[0]))
        .groupBy(*OFFER_RECORD_KEY)
        .agg(
            _last_loaded_figure(snapshot_date < dates[-1]).alias("old"),
            _last_loaded_figure(snapshot_date == dates[-1]).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *OFFER_RECORD_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("revised")
            .alias("change_type"),
            old.figure.alias("old_value"),
            new.figure.alias("new_value"),
        )
    )


def get_snapshot_extents(raw_df: DataFrame) -> DataFrame:
    """Return each snapshot's row count and highest `record_id`. Raw tables are append-only, so late records always show up here."""
    return raw_df.groupBy("snapshot_date").agg(
        count("*").alias("row_count"), F.max("record_id").alias("last_record_id")
    )


def upsert_offers(
    target_df: DataFrame, raw_df: DataFrame, snapshot_date: date
) -> DataFrame:
    """Upsert one snapshot of `raw_df`: insert new keys, update existing ones and retain those missing from the snapshot.

    Each row stores its per-snapshot values in `figures`, from which the other non-key columns are derived.
    A snapshot can therefore be merged again, with or without late-arriving records, or out of order.
    """
    date_lit = lit(snapshot_date)
    history = col("figures")
    updates_df = latest_per_key(
        _parse_offer_records(raw_df.filter(col("snapshot_date") == date_lit)),
        OFFER_RECORD_KEY,
        ["figure"],
    )
    other_entries = F.filter(
        coalesce("old.figures", array()), lambda entry: entry.snapshot_date != date_lit
    )
    new_entry = when(
        isnotnull("new"), struct(date_lit.alias("snapshot_date"), "new.figure")
    )
    values = history.figure
    revised_values = F.filter(
        values,
        lambda value, index: (index > 0) & ~value.eqNullSafe(get(values, index - 1)),
    )
    return (
        join_old_and_new(target_df, updates_df, OFFER_RECORD_KEY)
        .withColumn(
            "figures", sort_array(array_compact(array_append(other_entries, new_entry)))
        )
        .select(
            *OFFER_RECORD_KEY,
            array_max(history).figure.alias(OFFERS.measure),
            array_min(history).snapshot_date.alias("first_snapshot"),
            array_max(history).snapshot_date.alias("last_snapshot"),
            size(revised_values).alias("revisions"),
            history,
        )
    )


def compute_claimant_revisions(raw_df: DataFrame) -> DataFrame:
    """Compute, per snapshot and month, how much claimant counts changed from the immediately preceding snapshot."""
    dates = lit(_get_snapshot_dates(raw_df))
    records_df = stage(
        raw_df,
        BENEFITS.only(*TERRITORY_MONTH_KEY, "nb_alloc"),
        carry=["record_id", "snapshot_date"],
    ).dropna()
    previous_snapshot_window = (
        Window.partitionBy(*TERRITORY_MONTH_KEY)
        .orderBy("collection")
        .rangeBetween(-1, -1)
    )
    change = col("nb_alloc") - col("before")
    return (
        latest_per_key(
            records_df, ["snapshot_date", *TERRITORY_MONTH_KEY], ["nb_alloc"]
        )
        .withColumn("collection", array_position(dates, col("snapshot_date")))
        .withColumn("before", F.max("nb_alloc").over(previous_snapshot_window))
        .filter("before IS NOT NULL")
        .groupBy("snapshot_date", "annee_mois")
        .agg(
            count("*").alias("territories"),
            count_if(change != 0).alias("revised"),
            F.sum(change).alias("net_change"),
            ratio(F.sum(F.abs(change)), F.sum("before"), scale=100).alias(
                "abs_revision_pct"
            ),
        )
    )


def _get_snapshot_dates(raw_df: DataFrame) -> list[date]:
    """Return the snapshot dates, or a placeholder for an empty table, where any date gives the same result."""
    return snapshot_dates(raw_df) or [date.max]


def _parse_offer_records(raw_df: DataFrame) -> DataFrame:
    records_df = stage(
        raw_df,
        OFFERS.only(*OFFER_RECORD_KEY, OFFERS.measure),
        carry=["record_id", "snapshot_date"],
    )
    return records_df.dropna(subset=OFFER_RECORD_KEY).withColumnRenamed(
        OFFERS.measure, "figure"
    )


def _last_loaded_figure(condition: Column) -> Column:
    """Return the last loaded `figure` matching the condition, in a struct to distinguish a null value from no match."""
    latest_value = last_loaded_value_where(condition, "figure").alias("figure")
    return when(bool_or(condition), struct(latest_value))
