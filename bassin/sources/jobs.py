"""Jobs that collect service data into a `landing` folder and report on collection runs.

Unless a `service` is given, responses are replayed from the `api_responses` table in `data_dir`.
`zones`, `run_date`, `first_year` and `last_year` restrict which requests are made.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bassin.datasets import (
    BENEFITS,
    JOBSEEKERS,
    OFFERS,
    POPULATION,
    PaginationMode,
    get_dataset,
)
from bassin.functions.json_text import key_count
from bassin.models.staging import select_common_fields_by_source, type_records
from bassin.sources.collection import collect
from bassin.sources.landing import Landing
from bassin.sources.paging import RUN_YEAR_KEY, ResponseLogState, is_from_later_log
from bassin.sources.reliability import summarise_reliability
from bassin.sources.resumption import resume_failed_runs
from bassin.sources.services import RecordedService, Scope, Service
from bassin.sources.tables import read_table

# Typed fields returned alongside the JSON text of each collected record.
_OUTPUT_COLUMNS = {
    BENEFITS: ("annee_mois", "code_departement", "nb_alloc"),
    OFFERS: ("date", "code_departement", "nombre_d_offres_d_emploi"),
    JOBSEEKERS: ("date", "categorie", "age_detaille", "nombre_de_demandeurs_d_emploi"),
    POPULATION: ("geo", "age", "sex", "obs_value_niveau"),
}


def collect_source(
    spark: SparkSession,
    data_dir: str,
    source: str,
    landing: str | None = None,
    zones: Sequence[str] | None = None,
    run_date: date | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Land a snapshot for each complete run of one source, and return the collected records with their page.

    For sources that drop fields during collection, `field_count` is the number of fields remaining in each record.
    """
    dataset = get_dataset(source)
    scope = Scope([dataset], zones, run_date, first_year, last_year)
    result = collect(
        service or RecordedService.in_folder(spark, data_dir),
        scope,
        Landing.at(spark, landing),
    )
    page_col = (
        "page_offset" if dataset.paging is PaginationMode.OFFSET else "page_number"
    )
    lineage_cols = [
        "zone_code",
        "run_date",
        "query_year",
        col("page_ref").alias(page_col),
        "item_number",
    ]
    payload_cols = [col("raw_data").alias("record_json")]
    if dataset.dropped_keys:
        payload_cols.append(key_count("raw_data").alias("field_count"))
    return type_records(
        result.records(),
        dataset.only(*_OUTPUT_COLUMNS[dataset]),
        carry=[*lineage_cols, *payload_cols],
    )


def collect_benefits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Collect unemployment-insurance records, dropping their geometry fields. See `collect_source` for options."""
    return collect_source(spark, data_dir, BENEFITS.name, **options)


def collect_offers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Collect job-offer records. See `collect_source` for options."""
    return collect_source(spark, data_dir, OFFERS.name, **options)


def collect_jobseekers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Collect job-seeker records. See `collect_source` for options."""
    return collect_source(spark, data_dir, JOBSEEKERS.name, **options)


def collect_population(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Collect census observations, warning about years that hit the page limit. See `collect_source` for options."""
    return collect_source(spark, data_dir, POPULATION.name, **options)


def snapshot_archive_rotation(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Replay all runs of all sources in date order, and list the resulting current and archived snapshots."""
    landing_folder = Landing.at(spark, landing)
    collect(RecordedService.in_folder(spark, data_dir), Scope(), landing_folder)
    return landing_folder.snapshots()


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received record counts with the totals reported by the service, per run and year."""
    responses = RecordedService.in_folder(spark, data_dir).responses(Scope())
    return ResponseLogState(responses, count_records=True).completeness()


def collection_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing requests of failed runs. Only these need to be fetched on resume."""
    return ResponseLogState(
        RecordedService.in_folder(spark, data_dir).responses(Scope())
    ).missing_requests()


def collection_resume(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch the missing requests of failed runs, land the runs that become complete, and return all their records.

    Unless a `service` is given, responses are replayed from the `api_later_responses` table.
    """
    responses = RecordedService.in_folder(spark, data_dir).responses(Scope())
    service = service or RecordedService.in_folder(
        spark, data_dir, "api_later_responses"
    )
    raw_json = col("raw_data")
    output_cols = {
        "fetched_later": is_from_later_log(),
        "record_json": raw_json,
        "field_count": key_count(raw_json),
    }
    records = (
        resume_failed_runs(responses, service, Landing.at(spark, landing))
        .records()
        .withColumns(output_cols)
    )
    return select_common_fields_by_source(
        records, carry=[*RUN_YEAR_KEY, "page_ref", "item_number", *output_cols]
    )


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily request outcomes and failed attempts by cause, to show whether retries are sufficient."""
    return summarise_reliability(read_table(spark, data_dir, "api_responses"))
