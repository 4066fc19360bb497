"""Build warehouse models, running data quality checks on each before building its downstream models."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import now

from bassin.datasets import DATASETS, Dataset
from bassin.functions.periods import to_utc_ntz
from bassin.models.lineage import MODELS, BUILD_STAGES, Model, get_affected_models
from bassin.models.staging import stage
from bassin.operators.frames import create_small_dataframe
from bassin.operators.parallelism import map_concurrently, run_concurrently
from bassin.quality.checks import audit
from bassin.quality.suite import CHECKS
from bassin.session import SETTINGS, with_session_settings
from bassin.sources.snapshots import RecordReader
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Table
from bassin.storage.warehouse import QUALITY, Warehouse

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "build int, model string, check_name string, column_name string, failures bigint, passed boolean"
_CODEGEN_SETTINGS = {
    setting: SETTINGS[setting] for setting in ["spark.sql.codegen.hugeMethodLimit"]
}

# Converts a source's raw records to typed rows.
StagingFunction = Callable[[DataFrame, Dataset], DataFrame]


class QualityGate(StrEnum):
    """How to handle a failed check: skip downstream models, or only log a warning."""

    STRICT = "strict"
    WARN = "warn"


@dataclass(frozen=True)
class ModelOutcome:
    """A model's build result, read back from the warehouse. `rows` is None if skipped; `failures` is keyed by (check, column)."""

    model: Model
    rows: DataFrame | None = None
    row_count: int | None = None
    control_total: int | float | None = None
    failures: Mapping[tuple[str, str], int] = field(default_factory=dict)

    @property
    def failed_checks(self) -> int | None:
        return (
            None
            if self.rows is None
            else sum(count > 0 for count in self.failures.values())
        )

    @property
    def status(self) -> str:
        if self.rows is None:
            return "skipped"
        return "failed" if self.failed_checks else "passed"


class ChecksFailedError(RuntimeError):
    """Raised when models fail checks in strict mode, after all models that do not depend on them have been built."""

    def __init__(self, outcomes: Sequence[ModelOutcome]):
        self.outcomes = list(outcomes)
        failed = get_models_with_status("failed", outcomes)
        skipped = get_models_with_status("skipped", outcomes)
        super().__init__(
            f"checks failed on {', '.join(failed)}; skipped: {', '.join(skipped) or 'nothing'}"
        )


def build(
    warehouse: Warehouse,
    record_reader: RecordReader,
    datasets: Iterable[Dataset] = DATASETS,
    quality_gate: str = QualityGate.STRICT,
    control_columns: Mapping[str, str] | None = None,
    staging: StagingFunction = stage,
) -> list[ModelOutcome]:
    """Restage `datasets`, rebuild all downstream models and store the check results.

    Other upstream models are read from the warehouse, and skipped models keep their existing tables. Tables are replaced
    atomically, so an interrupted build is safe to rerun. `control_columns` maps a model to the column summed as its control total.
    """
    quality_gate = QualityGate(quality_gate)
    selected = get_affected_models(datasets)
    builder = _Builder(
        warehouse, record_reader, quality_gate, control_columns or {}, staging
    )
    builder.inputs.update(
        {
            name: MODELS[name].register(warehouse)
            for name in _get_unselected_parents(selected)
        }
    )
    outcomes = []
    for build_stage in BUILD_STAGES:
        outcomes += map_concurrently(
            warehouse.spark,
            builder.attempt,
            [model for model in build_stage if model.name in selected],
        )
    _store_check_results(check_results(warehouse), outcomes)
    if failed := get_models_with_status("failed", outcomes):
        if quality_gate is QualityGate.STRICT:
            raise ChecksFailedError(outcomes)
        log.warning("checks failed on %s", ", ".join(failed))
    return outcomes


def seed_upstream_models(
    warehouse: Warehouse, record_reader: RecordReader, datasets: Iterable[Dataset]
) -> None:
    """Seed a new warehouse with the models that a build of `datasets` reads but does not build, skipping quality checks."""
    upstream = _get_unselected_parents(get_affected_models(datasets))
    builder = _Builder(warehouse, record_reader)
    for build_stage in BUILD_STAGES:
        map_concurrently(
            warehouse.spark,
            builder.provide,
            [model for model in build_stage if model.name in upstream],
        )


def get_models_with_status(status: str, outcomes: Iterable[ModelOutcome]) -> list[str]:
    return [outcome.model.name for outcome in outcomes if outcome.status == status]


def check_results(warehouse: Warehouse) -> Table:
    """Return the table of check results for all builds. Builds are numbered from 0."""
    return warehouse.table(QUALITY, "check_results")


@dataclass
class _Builder:
    """Builds individual models. `inputs` maps each usable model to the DataFrame that its downstream models read."""

    warehouse: Warehouse
    records: RecordReader
    gate: QualityGate = QualityGate.STRICT
    controls: Mapping[str, str] = field(default_factory=dict)
    staging: StagingFunction = stage
    inputs: dict[str, DataFrame] = field(default_factory=dict)

    def attempt(self, model: Model) -> ModelOutcome:
        if not all(parent in self.inputs for parent in model.parents):
            return ModelOutcome(model)
        model_df = self._replace(model)
        audit_row, downstream_input = run_concurrently(
            self.warehouse.spark,
            lambda: audit(
                model_df, CHECKS[model.name], self.controls.get(model.name)
            ).first(),
            lambda: (
                checkpoint(model.summary(*self._parents(model)))
                if model.summary
                else model_df
            ),
        )
        failures = {
            (result.check_name, result.column_name): result.failures
            for result in audit_row.results
        }
        outcome = ModelOutcome(
            model, model_df, audit_row.row_count, audit_row.control_total, failures
        )
        if outcome.status == "passed" or self.gate is QualityGate.WARN:
            self.inputs[model.name] = downstream_input
        return outcome

    def provide(self, model: Model) -> None:
        self.inputs[model.name] = self._replace(model)

    def _parents(self, model: Model) -> list[DataFrame]:
        return [self.inputs[parent] for parent in model.parents]

    def _replace(self, model: Model) -> DataFrame:
        table = self.warehouse.table(model.layer, model.name)
        if model.dataset:
            table.replace(
                with_session_settings(
                    self.staging(self.records(model.dataset), model.dataset),
                    _CODEGEN_SETTINGS,
                )
            )
        elif model.transform:
            table.replace(model.transform(*self._parents(model)), model.cluster_by)
        return model.register(self.warehouse)


def _get_unselected_parents(selected: Sequence[str]) -> list[str]:
    return sorted(
        {parent for name in selected for parent in MODELS[name].parents}.difference(
            selected
        )
    )


def _store_check_results(table: Table, outcomes: Sequence[ModelOutcome]) -> None:
    build_number = table.next_version()
    results = [
        (
            build_number,
            outcome.model.name,
            check,
            column,
            failure_count,
            failure_count == 0,
        )
        for outcome in outcomes
        for (check, column), failure_count in outcome.failures.items()
    ]
    table.append(
        create_small_dataframe(table.spark, results, _RESULT_SCHEMA).withColumn(
            "checked_at", to_utc_ntz(now())
        )
    )
