"""Monthly pipeline for one warehouse: collect, ingest, rebuild and alert, one calendar month at a time.

A cycle's batch ID is the date ordinal of the month's last run. Each output is written idempotently
under that ID and the change feed is committed last, so an interrupted cycle can safely be rerun.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array, when

from bassin.analytics.rankings import format_alerts, rate_alerts
from bassin.datasets import DATASETS, Dataset
from bassin.ingestion.landed import FileFolder
from bassin.ingestion.load_history import LoadHistory
from bassin.ingestion.raw_store import RawStore
from bassin.ingestion.status import compute_daily_status
from bassin.ingestion.streams import ingest_new_files
from bassin.models.staging import stage
from bassin.operators.changes import build_change_feed, rows_differ
from bassin.operators.frames import create_small_dataframe
from bassin.operators.parallelism import run_concurrently
from bassin.plans.build import StagingFunction, build
from bassin.sources.collection import collect
from bassin.sources.landing import Landing
from bassin.sources.paging import ZONE_KEY
from bassin.sources.services import Scope, Service
from bassin.sources.snapshots import make_record_reader
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Commit, Table
from bassin.storage.warehouse import HISTORY, MARTS, QUALITY, Warehouse

_KEY = ("annee_mois", "code_departement", "nb_alloc")
_COMPARED_COLUMNS = (
    "departement",
    "code_region",
    "region",
    "nb_offres",
    "taux_chomage_indemnise",
)
_POPULATION_TOLERANCE = 0.01
_CHANGE_SCHEMA = (
    "cycle_month date, annee_mois date, code_departement string, nb_alloc bigint, change_type string, "
    "departement string, code_region string, region string, nb_offres bigint, taux_chomage_indemnise double, "
    "population_active double, score_desequilibre double"
)


@dataclass(frozen=True)
class MonthlyCycleRunner:
    service: Service
    landing: Landing
    warehouse: Warehouse
    gate: str
    threshold: float

    @property
    def changes(self) -> Table:
        """The change feed of the imbalance mart, with one batch per completed cycle."""
        return self.warehouse.table(HISTORY, "imbalance_changes", _CHANGE_SCHEMA)

    def catch_up(self, scope: Scope) -> None:
        """Process each month that has a run after the last completed cycle, oldest first."""
        days = sorted(
            day
            for (day,) in self.service.runs(scope)
            .select("run_date")
            .distinct()
            .collect()
        )
        pending_days = [
            day for day in days if day.toordinal() >= self.changes.next_version()
        ]
        staging = stage
        for month, run_dates in groupby(
            pending_days, key=lambda day: day.replace(day=1)
        ):
            staging = self._play(month, [scope.on(day) for day in run_dates], staging)

    def _play(
        self, month: date, scopes: Sequence[Scope], staging: StagingFunction
    ) -> StagingFunction:
        """Run one cycle and return an incremental staging function that lets the next cycle reuse its staged rows."""
        spark = self.warehouse.spark
        batch_id = scopes[-1].run_date.toordinal()
        store = RawStore(self.warehouse)
        mart = self.warehouse.table(MARTS, "mart_imbalance")
        start_commits = self._mart_at_start(batch_id)
        # Ingest after every run, because the month's next run archives the previous snapshot.
        for scope in scopes:
            collect(self.service, scope, self.landing)
            ingest_new_files(FileFolder(spark, self.landing.location), store)
        outcomes = build(
            self.warehouse,
            make_record_reader(spark, store.data_dir),
            DATASETS,
            self.gate,
            staging=staging,
        )

        def write_report(name: str, df: DataFrame) -> None:
            self.warehouse.table(QUALITY, name).append_batch(
                df.withColumn("cycle_month", lit(month)), batch_id
            )

        status_df = compute_daily_status(store.log)
        status_df = status_df.filter(
            col("status_date") == status_df.agg(F.max("status_date")).scalar()
        )
        tasks = partial(write_report, "cycle_zones", self._zones(month)), partial(
            write_report, "cycle_loads", status_df
        )
        run_concurrently(spark, partial(self._alert, batch_id), *tasks)

        new_df = mart.read()
        feed = build_change_feed(
            mart.read(start_commits) if start_commits else new_df.limit(0),
            new_df,
            _KEY,
            _has_changed,
        )
        output_columns = [
            "change_type",
            *_COMPARED_COLUMNS,
            "population_active",
            "score_desequilibre",
        ]
        self.changes.append_batch(
            feed.select(lit(month).alias("cycle_month"), *_KEY, *output_columns),
            batch_id,
        )
        built = {outcome.model.name: outcome.rows for outcome in outcomes}
        return partial(_stage_new_records, store.log, built, store.log.last_record_id())

    def _mart_at_start(self, batch_id: int) -> list[Commit]:
        """Return the imbalance mart's commits as of this cycle's first attempt, even if it has been rebuilt since."""
        schema = "version int, kind string, token string"
        starts = self.warehouse.table(HISTORY, "cycle_starts", schema)
        commits = create_small_dataframe(
            starts.spark,
            self.warehouse.table(MARTS, "mart_imbalance").commits(),
            schema,
        )
        return sorted(
            Commit(*row)
            for row in starts.read([starts.append_batch(commits, batch_id)]).collect()
        )

    def _alert(self, batch_id: int) -> None:
        snapshot = self.warehouse.table(MARTS, "mart_territory_snapshot").read()
        alerts = checkpoint(rate_alerts(snapshot, self.threshold))
        if not alerts.isEmpty():
            messages = Table(
                snapshot.sparkSession,
                self.warehouse.path(MARTS, "cycle_alert_lines"),
                file_format="text",
            )
            messages.append_batch(format_alerts(alerts), batch_id)

    def _zones(self, month: date) -> DataFrame:
        """Return, per source and zone, the latest complete run, a staleness flag and the month's failed runs."""
        run_date = col("run_date")
        is_complete = col("is_complete")
        latest_complete_run = F.max(when(is_complete, run_date))
        return (
            self.landing.reports.read()
            .groupBy(*ZONE_KEY)
            .agg(
                latest_complete_run.alias("run_in_force"),
                (~(latest_complete_run >= month).eqNullSafe(True)).alias("is_behind"),
                sort_array(
                    collect_set(when(~is_complete & (run_date >= month), run_date))
                ).alias("failed_runs"),
            )
        )


def _stage_new_records(
    history: LoadHistory,
    built: Mapping[str, DataFrame],
    last_typed: int,
    in_force: DataFrame,
    dataset: Dataset,
) -> DataFrame:
    """Stage records above the `last_typed` high-water mark and union them with staged rows that are still active.

    A superseded record never becomes active again, so `built` already has every record needed up to that mark.
    """
    retained_df = history.still_in_force(built[dataset.staging_model], dataset)
    return stage(in_force.filter(col("record_id") > last_typed), dataset).unionByName(
        retained_df
    )


def _has_changed(old: Column, new: Column) -> Column:
    return rows_differ(
        old, new, _COMPARED_COLUMNS, {"population_active": _POPULATION_TOLERANCE}
    )
