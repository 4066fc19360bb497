"""Streaming jobs that read the raw tables in `data_dir` and update tables in the LIVE schema of `warehouse`.

Each job resumes from its checkpoint in the warehouse, processes all available data and returns its table. If
`every` is set to a trigger interval, such as "1 minute", the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import BENEFITS, DATASETS, OFFERS
from bassin.models.on_demand import Models
from bassin.sources.tables import stream_raw
from bassin.storage.warehouse import Warehouse
from bassin.streaming import (
    claimants_per_offer,
    latest_benefits,
    load_windows,
    offer_totals,
    rate_alerts,
)
from bassin.vocabulary import ALERT_THRESHOLD


def stream_offer_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
    parts: int = offer_totals.NUM_BUCKETS,
) -> DataFrame:
    """Sum collected offers by snapshot, territory and month, deduplicating redelivered records."""
    target = Warehouse.at(spark, warehouse)
    offer_totals.start(
        stream_raw(spark, data_dir, OFFERS), target, every, parts
    ).awaitTermination()
    return offer_totals.table(target, parts).read()


def stream_latest_benefits(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each territory's latest claimant count and its change, even if snapshots arrive out of order."""
    target = Warehouse.at(spark, warehouse)
    latest_benefits.start(
        stream_raw(spark, data_dir, BENEFITS), target, every
    ).awaitTermination()
    return latest_benefits.read(target)


def stream_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Log one alert per territory and month as soon as its rate exceeds `threshold`."""
    target = Warehouse.at(spark, warehouse)
    benefits = stream_raw(spark, data_dir, BENEFITS)
    active_population = Models.over(spark, data_dir).active_population
    rate_alerts.start(
        benefits, active_population, target, threshold, every
    ).awaitTermination()
    return rate_alerts.table(target).read()


def stream_claimants_per_offer(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute claimants per offer from the benefit and offer streams, regardless of which arrives first."""
    target = Warehouse.at(spark, warehouse)
    benefits, offers = (
        stream_raw(spark, data_dir, dataset) for dataset in (BENEFITS, OFFERS)
    )
    claimants_per_offer.start(benefits, offers, target, every).awaitTermination()
    return claimants_per_offer.table(target).read()


def stream_load_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count records, files, malformed records and records that missed the build cutoff, by source and load hour."""
    target = Warehouse.at(spark, warehouse)
    raw_streams = {
        dataset: stream_raw(spark, data_dir, dataset) for dataset in DATASETS
    }
    load_windows.start(raw_streams, target, every).awaitTermination()
    return load_windows.table(target).read()
