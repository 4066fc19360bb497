"""Lazy access to models as DataFrames, computed from raw tables or read from a built warehouse.

JSON parsing dominates the compute cost, so each model requests only the fields and records it uses.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, when

from bassin.datasets import BENEFITS, JOBSEEKERS, OFFERS, POPULATION, Dataset
from bassin.functions.arithmetic import wide_sum
from bassin.models import dimensions, intermediate, marts
from bassin.models.intermediate import (
    IS_COLLECTED_DETAIL,
    OFFER_COUNT_COLUMNS,
    OFFER_GRAIN,
    RATE_COLUMNS,
)
from bassin.models.lineage import MODELS
from bassin.models.staging import prefilter_by_values, stage
from bassin.operators.frames import shared
from bassin.operators.joins import lookup_join
from bassin.operators.parallelism import map_concurrently
from bassin.sources.snapshots import RecordReader, make_record_reader
from bassin.sources.tables import has_raw_tables
from bassin.storage.scratch import checkpoint, materialize
from bassin.storage.warehouse import Warehouse
from bassin.vocabulary import (
    CENSUS_TOTAL,
    COLLECTED_OFFERS,
    OFFER_RECORD_KEY,
    TERRITORY,
    TERRITORY_COLUMNS,
    TERRITORY_MONTH_KEY,
    WORKING_AGE_BANDS,
)


class Models:
    """Expose models by attribute or by name. Models not in `materialized` are computed using `record_reader`.

    Sources are read only when a requested model depends on them.
    """

    def __init__(
        self,
        record_reader: RecordReader,
        materialized: Mapping[str, DataFrame] | None = None,
    ):
        self._records = record_reader
        self._stored = dict(materialized or {})
        for name, df in self._stored.items():
            setattr(self, name, df)

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, snapshots: str = "current"
    ) -> "Models":
        """Create models from the raw tables in `data_dir`, or from its materialized tables if it is a warehouse."""
        if has_raw_tables(spark, data_dir):
            return cls(make_record_reader(spark, data_dir, snapshots))
        warehouse = Warehouse(spark, data_dir)
        tables = {
            model.name: warehouse.table(model.layer, model.name)
            for model in MODELS.values()
        }
        materialized = {
            name: table.read()
            for name, table in tables.items()
            if snapshots == "current" and table.exists()
        }
        return cls(make_record_reader(spark, data_dir, snapshots), materialized)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def keeping(self, spark: SparkSession, *datasets: Dataset) -> "Models":
        """Return a copy with the staged `datasets` and aggregated offers materialized up front, for reuse across models."""
        pending_names = [
            dataset.staging_model
            for dataset in datasets
            if dataset.staging_model not in self._stored
        ]
        materialized = self._stored | dict(
            zip(
                pending_names,
                map_concurrently(
                    spark, lambda name: materialize(self[name]), pending_names
                ),
            )
        )
        offers = checkpoint(Models(self._records, materialized).offers_by_label)
        return Models(
            self._records,
            {
                "offers_by_label": offers,
                "dim_territory": dimensions.dim_territory(offers),
                **materialized,
            },
        )

    def staged(
        self, dataset: Dataset, *columns: str, needs: Sequence[Sequence[str]] = ()
    ) -> DataFrame:
        """Return a source's `record_id` and typed `columns` (all columns by default).

        `needs` is a prefilter hint for callers that only want rows containing a value from each list.
        Most other records are skipped before parsing, but the caller must still apply the exact filter.
        """
        columns = tuple(dict.fromkeys(columns or dataset.columns))
        if dataset.staging_model in self._stored:
            return self._stored[dataset.staging_model].select("record_id", *columns)
        raw_records = self._records(dataset)
        for values in needs:
            raw_records = prefilter_by_values(raw_records, values)
        return stage(raw_records, dataset.only(*columns))

    def row_count(self, dataset: Dataset) -> int:
        """Count a source's staged rows without parsing them."""
        staging_table = self._stored.get(dataset.staging_model)
        return (
            self._records(dataset) if staging_table is None else staging_table
        ).count()

    def collected_offers(self, *columns: str) -> DataFrame:
        """Return staged collected offers with a specific job type, selecting at least `columns`."""
        offers = self.staged(
            OFFERS, *columns, *OFFER_COUNT_COLUMNS, needs=[[COLLECTED_OFFERS]]
        )
        return offers.filter(IS_COLLECTED_DETAIL)

    @cached_property
    def stg_benefits(self) -> DataFrame:
        return self.staged(BENEFITS)

    @cached_property
    def stg_offers(self) -> DataFrame:
        return self.staged(OFFERS)

    @cached_property
    def stg_jobseekers(self) -> DataFrame:
        return self.staged(JOBSEEKERS)

    @cached_property
    def stg_population(self) -> DataFrame:
        return self.staged(POPULATION)

    @cached_property
    def offer_figures(self) -> DataFrame:
        """Staged offers projected to their record key and measure."""
        return self.staged(OFFERS, *OFFER_RECORD_KEY, OFFERS.measure)

    @cached_property
    def offers_by_label(self) -> DataFrame:
        """Territory labels and monthly totals for the marts, computed in a single scan of offers (the largest source)."""
        is_collected = expr(IS_COLLECTED_DETAIL)
        return shared(
            self.staged(OFFERS, *TERRITORY_COLUMNS, "date", *OFFER_COUNT_COLUMNS)
            .groupBy(*TERRITORY_COLUMNS, "date")
            .agg(
                bool_or(is_collected).alias("is_collected"),
                wide_sum(when(is_collected, col(OFFERS.measure))).alias(OFFERS.measure),
            )
        )

    @cached_property
    def active_population(self) -> DataFrame:
        return intermediate.active_population(self._working_age_census)

    @cached_property
    def unemployment_rate(self) -> DataFrame:
        return intermediate.unemployment_rate(
            self.staged(BENEFITS, *RATE_COLUMNS), self._working_age_census
        )

    @cached_property
    def offers_enriched(self) -> DataFrame:
        return intermediate.offers_enriched(
            self.collected_offers(*OFFER_GRAIN), self._working_age_census
        )

    @cached_property
    def dim_territory(self) -> DataFrame:
        return dimensions.dim_territory(self.staged(OFFERS, *TERRITORY_COLUMNS))

    @cached_property
    def dim_age_band(self) -> DataFrame:
        return dimensions.dim_age_band(self.staged(POPULATION, "age"))

    @cached_property
    def mart_territory_snapshot(self) -> DataFrame:
        return marts.territory_snapshot(*self._mart_inputs)

    @cached_property
    def mart_imbalance(self) -> DataFrame:
        return marts.imbalance(*self._mart_inputs)

    @cached_property
    def mart_monthly_evolution(self) -> DataFrame:
        return marts.monthly_evolution(*self._mart_inputs)

    @cached_property
    def monthly_series(self) -> DataFrame:
        """Evolution mart rows, for callers that do not need the month-over-month change."""
        if "mart_monthly_evolution" in self._stored:
            return self.mart_monthly_evolution
        return marts.monthly_series(*self._mart_inputs)

    @cached_property
    def mart_months(self) -> DataFrame:
        """Distinct (territory, month) keys underlying the marts, computed without summing offers."""
        territory_months = (
            self.staged(BENEFITS, *TERRITORY_MONTH_KEY)
            .select(*TERRITORY_MONTH_KEY)
            .distinct()
        )
        known_territories = (
            self.staged(OFFERS, *TERRITORY).select(*TERRITORY).dropna().distinct()
        )
        return lookup_join(territory_months, known_territories, TERRITORY)

    @cached_property
    def claimant_series(self) -> DataFrame:
        return marts.claimant_series(
            self.staged(BENEFITS, *TERRITORY_MONTH_KEY, "nb_alloc")
        )

    @cached_property
    def rate_series(self) -> DataFrame:
        return marts.rate_series(self.unemployment_rate)

    @cached_property
    def territory_month_panel(self) -> DataFrame:
        return marts.territory_month_panel(*self._mart_inputs)

    @cached_property
    def _mart_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        offers = marts.monthly_offers(self.offers_by_label.filter("is_collected"))
        return (
            self.unemployment_rate,
            offers,
            dimensions.dim_territory(self.offers_by_label),
        )

    @cached_property
    def _working_age_census(self) -> DataFrame:
        return self.staged(POPULATION, needs=[[CENSUS_TOTAL], WORKING_AGE_BANDS])
