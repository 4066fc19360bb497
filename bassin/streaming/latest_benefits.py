"""The latest claimant count for each territory and its percentage change.

The state table holds the latest record for each of a territory's two most recent months. Older months
can never affect the result, so no other state is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    get,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from bassin.functions.arithmetic import percent_change
from bassin.storage.table import KeyedTable
from bassin.storage.warehouse import LIVE, Warehouse
from bassin.streaming import runner
from bassin.streaming.arrivals import extract_claimant_counts
from bassin.vocabulary import TERRITORY_MONTH_KEY

# Field order defines the sort order: by month, with ties broken by snapshot date and then record ID.
_OBSERVATION_COLUMNS = ("annee_mois", "snapshot_date", "record_id", "nb_alloc")
_STATE_SCHEMA = (
    "code_departement string, "
    "figures array<struct<annee_mois: date, snapshot_date: date, record_id: bigint, nb_alloc: bigint>>"
)


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per territory with its two latest observed months and the percentage change between them."""
    state_df = _get_state_table(warehouse).read()
    latest = get("figures", 0)
    previous = get("figures", 1)
    return state_df.select(
        "code_departement",
        latest.annee_mois.alias("derniere_periode"),
        latest.snapshot_date.alias("snapshot_date"),
        latest.nb_alloc.alias("nb_alloc"),
        previous.annee_mois.alias("previous_month"),
        previous.nb_alloc.alias("previous_nb_alloc"),
        percent_change(latest.nb_alloc, previous.nb_alloc).alias("change_pct"),
    )


def start(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    state_table = _get_state_table(warehouse)

    def upsert_state(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(
            _compute_state_updates(batch_df, state_table.read()), batch_id
        )

    return runner.start(
        extract_claimant_counts(raw_df),
        upsert_state,
        warehouse.stream_checkpoint("latest_benefits"),
        every,
    )


def _compute_state_updates(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    sorted_observations = sort_array(
        concat("arrived", coalesce("before", array())), asc=False
    )
    latest_per_month = F.filter(
        "known",
        lambda obs, i: ~obs.annee_mois.eqNullSafe(get("known", i - 1).annee_mois),
    )
    return (
        batch_df.groupBy(*TERRITORY_MONTH_KEY)
        .agg(F.max(struct(*_OBSERVATION_COLUMNS)).alias("figure"))
        .groupBy("code_departement")
        .agg(
            F.slice(sort_array(collect_list("figure"), asc=False), 1, 2).alias(
                "arrived"
            )
        )
        .join(
            state_df.withColumnRenamed("figures", "before"), "code_departement", "left"
        )
        .withColumn("known", sorted_observations)
        .withColumn("figures", F.slice(latest_per_month, 1, 2))
        .filter("figures IS DISTINCT FROM before")
        .select("code_departement", "figures")
    )


def _get_state_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.table(LIVE, "latest_benefits", _STATE_SCHEMA), ["code_departement"]
    )
