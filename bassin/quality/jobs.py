"""Jobs that validate, reconcile and profile the raw tables in `data_dir` and the models built from them."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from bassin.datasets import BENEFITS, DATASETS, OFFERS, POPULATION, Dataset
from bassin.models.on_demand import Models
from bassin.operators.frames import shared, union_with_label
from bassin.operators.parallelism import map_concurrently, materialize_bounded
from bassin.quality import checks, drift, freshness, profiling, reconciliation, suite
from bassin.quality.quarantine import split_valid_and_invalid
from bassin.sources.snapshots import make_record_reader
from bassin.sources.tables import for_each_source, read_raw
from bassin.storage.warehouse import QUALITY, STAGING, Warehouse
from bassin.vocabulary import (
    OFFER_RECORD_KEY,
    RATE_COLUMN,
    TERRITORY,
    TERRITORY_MONTH_KEY,
)

_GRAINS = {
    "dim_age_band": ("code_tranche_age",),
    "dim_territory": TERRITORY,
    "mart_territory_snapshot": TERRITORY,
    "stg_benefits": TERRITORY_MONTH_KEY,
    "mart_imbalance": TERRITORY_MONTH_KEY,
    "mart_monthly_evolution": TERRITORY_MONTH_KEY,
}


def quality_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run all 48 checks without overwriting any model, and store each check's failure count."""
    models = Models.over(spark, data_dir).keeping(spark, BENEFITS, OFFERS, POPULATION)
    audits = _summarise_models(spark, models, checks.audit, suite.CHECKS)
    report = audits.select("model", inline("results")).withColumn(
        "passed", col("failures") == 0
    )
    return Warehouse.at(spark, warehouse).replace(QUALITY, "quality_report", report)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the 36 required columns."""
    models = Models.over(spark, data_dir).keeping(spark, BENEFITS, OFFERS, POPULATION)
    not_null_checks = {
        model: suite.get_checks_by_name(model, "not_null") for model in suite.CHECKS
    }
    results = _summarise_models(spark, models, checks.audit, not_null_checks).select(
        "*", inline("results")
    )
    return results.select("model", "column_name", "row_count", "failures")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the dimensions, and duplicate territory-months in the monthly models."""
    models = Models.over(spark, data_dir).keeping(spark, BENEFITS, POPULATION)
    return _summarise_models(spark, models, checks.key_summary, _GRAINS)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unexpected category values in the staging models, with their record counts."""
    models = Models.over(spark, data_dir)
    rejected_by_model = {}
    for dataset in DATASETS:
        if value_checks := suite.get_checks_by_name(
            dataset.staging_model, "accepted_values"
        ):
            staged_df = models.staged(
                dataset, *(check.column for check in value_checks)
            )
            rejected_by_model[dataset.staging_model] = checks.count_rejected_values(
                staged_df, value_checks
            )
    return union_with_label("model", rejected_by_model)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benefit and census codes that are missing from the territory dimension and so never reach a mart."""
    models, orphans = Models.over(spark, data_dir), {}
    territory_codes = shared(models.dim_territory.select("code_departement"))
    for dataset in (BENEFITS, POPULATION):
        codes = models.staged(dataset, dataset.area)
        orphans[dataset.staging_model] = checks.Relationship(
            dataset.area, territory_codes
        ).failing_rows(codes)
    return union_with_label("model", orphans)


def check_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose rate is below 0 or above 50 percent, which usually indicates a bad census value."""
    return suite.RATE_RANGE.failing_rows(
        Models.over(spark, data_dir).unemployment_rate
    ).select(
        "record_id",
        "annee_mois",
        "code_departement",
        "nb_alloc",
        "population_active",
        RATE_COLUMN,
    )


def check_territory_coverage(
    spark: SparkSession, data_dir: str, minimum: int = suite.MINIMUM_TERRITORIES
) -> DataFrame:
    """Check whether the snapshot mart has enough territories for national coverage."""
    months_df = Models.over(spark, data_dir).mart_months.dropna()
    return (
        checks.Coverage("code_departement", minimum)
        .verdict(months_df)
        .withColumnRenamed("found", "territories")
    )


def check_score_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the imbalance rows whose score is negative as a result of corrections."""
    return suite.SCORE_NON_NEGATIVE.failing_rows(
        Models.over(spark, data_dir).mart_imbalance
    ).select(
        "annee_mois",
        "code_departement",
        "nb_alloc",
        "nb_offres",
        RATE_COLUMN,
        "score_desequilibre",
    )


def check_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each territory's series, where a month-over-month change spans more than one month."""
    return suite.MONTH_GAPS.failing_rows(Models.over(spark, data_dir).mart_months)


def staging_quarantine(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid records with a reason, and write the rest to tables that pass every staging check."""
    target = Warehouse.at(spark, warehouse)

    def clean_dataset(dataset: Dataset) -> DataFrame:
        valid_df, invalid_df = split_valid_and_invalid(
            make_record_reader(spark, data_dir)(dataset), dataset
        )
        target.replace(STAGING, f"clean_{dataset.name}", valid_df)
        return invalid_df

    return target.replace(
        QUALITY, "quarantine", for_each_source(spark, clean_dataset).hint("rebalance")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types of every snapshot, flagging those that are new for the source."""
    return for_each_source(
        spark, lambda dataset: drift.field_inventory(read_raw(spark, data_dir, dataset))
    )


def duplicate_offer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate offer records and report how much they inflate the totals."""
    models = Models.over(spark, data_dir)
    return materialize_bounded(
        reconciliation.duplicate_offer_cells(models.offer_figures),
        models.row_count(OFFERS),
    )


def offers_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published offer totals that do not match the sum over job types used by the marts."""
    return reconciliation.offer_totals(Models.over(spark, data_dir).offer_figures)


def jobseeker_category_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ABC and ABCDE job-seeker counts that do not match the sum of their member categories."""
    return reconciliation.reconcile_jobseeker_categories(
        Models.over(spark, data_dir).stg_jobseekers
    )


def territory_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each territory's lag per source, to detect snapshot rows that are stale or mix months."""
    models = Models.over(spark, data_dir)
    benefits, offers = (
        models.staged(dataset, dataset.area, dataset.period)
        for dataset in (BENEFITS, OFFERS)
    )
    return freshness.territory_freshness(benefits, offers, models.active_population)


def raw_audit_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Take a deterministic sample of raw records from every loaded file, so that an auditor can reproduce it."""

    def sample_dataset(dataset: Dataset) -> DataFrame:
        raw_df = read_raw(spark, data_dir, dataset)
        return materialize_bounded(profiling.audit_sample(raw_df, size), raw_df.count())

    return for_each_source(spark, sample_dataset)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, null count and approximate distinct count of every staged column."""
    models = Models.over(spark, data_dir)
    profiles = {
        dataset.staging_model: profiling.profile_columns(
            models.staged(dataset), dataset.columns
        )
        for dataset in DATASETS
    }
    return union_with_label("model", profiles)


def approx_series_coverage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store a theta sketch of each month's offer series, and estimate coverage per month, year and overall."""
    sketches = profiling.monthly_series_sketches(
        Models.over(spark, data_dir).staged(OFFERS, *OFFER_RECORD_KEY)
    )
    stored_sketches = Warehouse.at(spark, warehouse).replace(
        QUALITY, "offer_series_sketches", sketches
    )
    return profiling.series_coverage(stored_sketches)


def _summarise_models(
    spark: SparkSession,
    models: Models,
    summarise: Callable[..., DataFrame],
    args_by_model: Mapping[str, Sequence],
) -> DataFrame:
    """Concurrently compute a one-row summary of each model in `args_by_model`."""

    def summarise_model(model: str) -> pa.Table:
        # Skip the evolution mart's sort: no check reads the two columns that require it.
        df = (
            models.monthly_series
            if model == "mart_monthly_evolution"
            else models[model]
        )
        return (
            summarise(df, args_by_model[model])
            .select(lit(model).alias("model"), "*")
            .toArrow()
        )

    summaries = pa.concat_tables(
        map_concurrently(spark, summarise_model, args_by_model),
        promote_options="permissive",
    )
    return spark.createDataFrame(summaries).coalesce(1)
