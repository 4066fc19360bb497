"""Jobs that build and validate the warehouse.

With the default "strict" `gate`, a failed check skips downstream models and fails the job; with
"warn" it is only recorded. Without a `warehouse`, a job builds in scratch space.

A refresh stages either the "current" `snapshots` or "all" of them. If `collected_since` is set, it
fails fast unless each of its sources has a snapshot on or after that date.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import DATASETS, MONTHLY_DATASETS, POPULATION, Dataset
from bassin.ingestion.landed import FileFolder
from bassin.ingestion.raw_store import RawStore
from bassin.ingestion.streams import ingest_new_files
from bassin.operators.frames import create_small_dataframe, union_all
from bassin.plans.build import (
    ChecksFailedError,
    QualityGate,
    build,
    get_models_with_status,
    seed_upstream_models,
)
from bassin.plans.cycle import MonthlyCycleRunner
from bassin.sources.collection import collect
from bassin.sources.landing import Landing
from bassin.sources.services import RecordedService, Scope, Service
from bassin.sources.snapshots import (
    make_record_reader,
    require_fresh,
    snapshot_as_of,
    snapshot_dates,
)
from bassin.sources.tables import read_raw
from bassin.storage.warehouse import QUALITY, Warehouse
from bassin.vocabulary import ALERT_THRESHOLD

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RefreshConfig:
    """The sources that a refresh restages, and the column summed as each model's control total."""

    name: str
    datasets: Sequence[Dataset]
    control_type: str
    controls: Mapping[str, str]


_RATE_MODELS = (
    "unemployment_rate",
    "mart_territory_snapshot",
    "mart_imbalance",
    "mart_monthly_evolution",
)
_CONTROL_TOTAL_COLUMNS = {
    **{dataset.staging_model: dataset.measure for dataset in MONTHLY_DATASETS},
    **dict.fromkeys(_RATE_MODELS, "nb_alloc"),
    "offers_enriched": "nb_offres_collectees",
}
_CENSUS_CONTROL_TOTAL_COLUMNS = {
    "stg_population": POPULATION.measure,
    "dim_age_band": "ordre_affichage",
    **dict.fromkeys((*_RATE_MODELS, "offers_enriched"), "population_active"),
}
_MONTHLY_REFRESH = _RefreshConfig(
    "monthly", MONTHLY_DATASETS, "bigint", _CONTROL_TOTAL_COLUMNS
)
_ANNUAL_REFRESH = _RefreshConfig(
    "annual", [POPULATION], "double", _CENSUS_CONTROL_TOTAL_COLUMNS
)
_FULL_REFRESH = _RefreshConfig("full", DATASETS, "bigint", _CONTROL_TOTAL_COLUMNS)


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    gate: str = QualityGate.STRICT,
    snapshots: str = "current",
    collected_since: date | None = None,
) -> DataFrame:
    """Restage the three monthly sources, rebuild and validate downstream models, and report control totals."""
    return _run_refresh(
        _MONTHLY_REFRESH, spark, data_dir, warehouse, gate, snapshots, collected_since
    )


def annual_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    gate: str = QualityGate.STRICT,
    snapshots: str = "current",
    collected_since: date | None = None,
) -> DataFrame:
    """Restage the census, rebuild and validate downstream models, and report control totals."""
    return _run_refresh(
        _ANNUAL_REFRESH, spark, data_dir, warehouse, gate, snapshots, collected_since
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    gate: str = QualityGate.STRICT,
    snapshots: str = "current",
) -> DataFrame:
    """Build and validate all eleven models from the raw tables, to bootstrap or recover a warehouse."""
    return _run_refresh(
        _FULL_REFRESH, spark, data_dir, warehouse, gate, snapshots, collected_since=None
    )


def initial_load(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    warehouse: str | None = None,
    gate: str = QualityGate.STRICT,
    service: Service | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Run the initial load (collect, land, ingest, build and validate) and return the imbalance mart.

    Uses the latest complete run for each source and zone. If interrupted, rerun the job with
    the same landing folder and warehouse: no record is landed or loaded twice.
    """
    folder = Landing.at(spark, landing)
    target = Warehouse.at(spark, warehouse)
    collect(
        service or RecordedService.in_folder(spark, data_dir),
        scope,
        folder,
        newest_complete_only=True,
    )
    store = RawStore(target)
    ingest_new_files(FileFolder(spark, folder.location), store)
    outcomes = build(target, make_record_reader(spark, store.data_dir), DATASETS, gate)
    return next(
        outcome.rows for outcome in outcomes if outcome.model.name == "mart_imbalance"
    )


def monthly_cycle(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    warehouse: str | None = None,
    gate: str = QualityGate.STRICT,
    threshold: float = ALERT_THRESHOLD,
    service: Service | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Collect, ingest, rebuild and alert for every pending month, and return the imbalance mart's change feed.

    A complete run replaces its zone's records, while a failed run leaves them active; see the
    `cycle_zones` and `cycle_loads` tables in QUALITY. A month that fails the strict gate stays
    pending. The job is idempotent: rerunning it does not duplicate records or alert lines.
    """
    service = service or RecordedService.in_folder(spark, data_dir)
    runner = MonthlyCycleRunner(
        service,
        Landing.at(spark, landing),
        Warehouse.at(spark, warehouse),
        gate,
        threshold,
    )
    runner.catch_up(scope)
    return runner.changes.read()


def gated_build_replay(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the warehouse as of each snapshot date, and report which models would have passed the strict gate."""
    target = Warehouse.at(spark, warehouse)
    raw_dfs = {dataset: read_raw(spark, data_dir, dataset) for dataset in DATASETS}
    report = []
    for day in snapshot_dates(
        union_all(raw_dfs[dataset] for dataset in MONTHLY_DATASETS)
    ):
        snapshot_dfs = {
            dataset: snapshot_as_of(df, day) for dataset, df in raw_dfs.items()
        }
        try:
            outcomes = build(target, snapshot_dfs.get)
        except ChecksFailedError as error:
            outcomes = error.outcomes
            log.warning(
                "build of %s: checks failed on %s",
                day,
                ", ".join(get_models_with_status("failed", outcomes)),
            )
        report += [
            (day, o.model.name, o.status, o.row_count, o.failed_checks)
            for o in outcomes
        ]
    schema = "run_date date, model string, status string, row_count bigint, failed_checks int"
    return target.replace(
        QUALITY, "replay_report", create_small_dataframe(spark, report, schema)
    )


def _run_refresh(
    refresh: _RefreshConfig,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    gate: str | None,
    snapshots: str,
    collected_since: date | None,
) -> DataFrame:
    if collected_since:
        require_fresh(spark, data_dir, refresh.datasets, collected_since)
    target = Warehouse.at(spark, warehouse)
    record_reader = make_record_reader(spark, data_dir, snapshots)
    if target.is_trial:
        seed_upstream_models(target, record_reader, refresh.datasets)
    outcomes = build(target, record_reader, refresh.datasets, gate, refresh.controls)
    report = [
        (o.model.name, o.model.layer, o.row_count, o.failed_checks, o.control_total)
        for o in outcomes
    ]
    schema = f"model string, layer string, row_count bigint, failed_checks int, control_total {refresh.control_type}"
    return target.replace(
        QUALITY,
        f"{refresh.name}_refresh_report",
        create_small_dataframe(spark, report, schema),
    )
