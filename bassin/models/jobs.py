"""Jobs that each build one model from the raw tables in `data_dir`. Materialized models overwrite their `warehouse` table."""

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import BENEFITS, JOBSEEKERS, OFFERS, POPULATION, Dataset
from bassin.models import intermediate
from bassin.models.lineage import MODELS
from bassin.models.on_demand import Models
from bassin.models.staging import stage
from bassin.sources.snapshots import make_record_reader
from bassin.storage.warehouse import Warehouse


def stg_benefits(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the current snapshot of unemployment-insurance records into a typed staging table."""
    return _restage(spark, data_dir, BENEFITS, warehouse, strict)


def stg_offers(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the current snapshot of job-offer records into a typed staging table."""
    return _restage(spark, data_dir, OFFERS, warehouse, strict)


def stg_jobseekers(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the current snapshot of job-seeker records into a typed staging table."""
    return _restage(spark, data_dir, JOBSEEKERS, warehouse, strict)


def stg_population(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten the current snapshot of census observations into a typed staging table."""
    return _restage(spark, data_dir, POPULATION, warehouse, strict)


def active_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population aged 15 to 64 by territory and year. This is the denominator of every rate."""
    return Models.over(spark, data_dir).active_population


def unemployment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claimants as a percentage of the same year's working-age population for each benefit record."""
    return Models.over(spark, data_dir).unemployment_rate


def offers_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum collected offers by month, territory, job type and qualification, and add offers per 1,000 working-age people."""
    return Models.over(spark, data_dir).offers_enriched


def rate_latest_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claimant rate with an as-of census lookup, so months after the latest census also get a rate."""
    models = Models.over(spark, data_dir)
    return intermediate.rate_latest_census(
        models.stg_benefits, models.active_population
    )


def dim_territory(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the territory dimension, with one name and region per territory code in the offers."""
    return _rebuild(spark, data_dir, "dim_territory", warehouse)


def dim_age_band(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the census age-band dimension, with labels, display order and a working-age flag."""
    return _rebuild(spark, data_dir, "dim_age_band", warehouse)


def mart_territory_snapshot(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the snapshot mart with each territory's latest claimants, rate, spending and offers."""
    return _rebuild(spark, data_dir, "mart_territory_snapshot", warehouse)


def mart_imbalance(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    snapshots: str = "current",
) -> DataFrame:
    """Score the imbalance between claimants and job offers for each territory and month."""
    return _rebuild(spark, data_dir, "mart_imbalance", warehouse, snapshots)


def mart_monthly_evolution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build a monthly time series per territory, with offer density and the change in claimants."""
    return _rebuild(spark, data_dir, "mart_monthly_evolution", warehouse)


def append_only_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the imbalance mart from all snapshots, for reconciliation with an append-only warehouse."""
    return mart_imbalance(spark, data_dir, warehouse, snapshots="all")


def territory_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an analysis panel with exactly one row per territory and month and no double-counted metrics."""
    return Models.over(spark, data_dir).territory_month_panel


def _restage(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    warehouse: str | None,
    strict: bool,
) -> DataFrame:
    staged_records = stage(
        make_record_reader(spark, data_dir)(dataset), dataset, strict=strict
    )
    return MODELS[dataset.staging_model].store(
        Warehouse.at(spark, warehouse), staged_records
    )


def _rebuild(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    warehouse: str | None,
    snapshots: str = "current",
) -> DataFrame:
    """Rebuild a model from raw records, even if `data_dir` is a warehouse where it is already materialized."""
    return MODELS[model_name].store(
        Warehouse.at(spark, warehouse),
        Models(make_record_reader(spark, data_dir, snapshots))[model_name],
    )
