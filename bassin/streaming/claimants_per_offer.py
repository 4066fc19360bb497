"""Streaming ratio of claimants to collected offers, independent of which source arrives first.

The streams are unioned and aggregated instead of joined. State then holds one small row per
snapshot, territory and month instead of every record, and a source that never arrives leaves its measure null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from bassin.functions.arithmetic import ratio
from bassin.storage.table import KeyedTable
from bassin.storage.warehouse import LIVE, Warehouse
from bassin.streaming import runner
from bassin.streaming.arrivals import extract_claimant_counts, collected_offers

_KEY = ["snapshot_date", "code_departement", "annee_mois"]
_SCHEMA = (
    "snapshot_date date, code_departement string, annee_mois date, "
    "nb_alloc bigint, nb_offres bigint, claimants_per_offer double"
)


def table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table(LIVE, "claimants_per_offer", _SCHEMA), _KEY)


def start(
    raw_benefits: DataFrame,
    raw_offers: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    offers = collected_offers(raw_offers).withColumnRenamed("date", "annee_mois")
    updates = (
        extract_claimant_counts(raw_benefits)
        .unionByName(offers, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(
            max_by("nb_alloc", "record_id").alias("nb_alloc"),
            F.sum("nb_offres").alias("nb_offres"),
        )
        .withColumn("claimants_per_offer", ratio("nb_alloc", "nb_offres"))
    )
    return runner.start(
        updates,
        table(warehouse).upsert,
        warehouse.stream_checkpoint("claimants_per_offer"),
        trigger_interval,
    )
