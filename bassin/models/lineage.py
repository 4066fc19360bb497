"""Model dependencies and warehouse materialization settings."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bassin.datasets import DATASETS, Dataset
from bassin.models import dimensions, intermediate, marts
from bassin.storage.warehouse import INTERMEDIATE, MARTS, STAGING, Warehouse
from bassin.vocabulary import TERRITORY

_MOST_AMENDMENTS = 6


@dataclass(frozen=True)
class Model:
    """A staging table for a `dataset`, a `view` over parent models, or a table built from them by `transform`.

    If all downstream models need the same aggregate (`summary`), the build computes it once, directly
    from the parents, and passes it downstream in place of the full model.
    """

    name: str
    layer: str
    parents: tuple[str, ...] = ()
    dataset: Dataset | None = None
    view: str | None = None
    transform: Callable[..., DataFrame] | None = None
    summary: Callable[..., DataFrame] | None = None
    cluster_by: tuple[str, ...] = ()

    def store(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        return warehouse.replace(self.layer, self.name, rows, self.cluster_by)

    def amend(
        self, warehouse: Warehouse, change_feed: DataFrame, keys: Sequence[str]
    ) -> None:
        """Write only the changes. They are merged on read in commit order, so the table is compacted periodically."""
        table = warehouse.table(self.layer, self.name)
        table.amend(change_feed, keys)
        if len(table.commits()[1:]) > _MOST_AMENDMENTS:
            self.store(warehouse, table.read())
        elif not warehouse.is_trial:
            self.register(warehouse)

    def register(self, warehouse: Warehouse) -> DataFrame:
        """Register the table or view in the session catalog. A view's parents must already be registered."""
        if self.view is None:
            return warehouse.register(self.layer, self.name)
        parent_tables = {
            parent: warehouse.sql_name(MODELS[parent].layer, parent)
            for parent in self.parents
        }
        return warehouse.replace_view(
            self.layer, self.name, self.view.format(**parent_tables)
        )


def _define_mart(
    name: str, transform: Callable[..., DataFrame], cluster_by: tuple[str, ...]
) -> Model:
    parents = ("unemployment_rate", "offers_enriched", "dim_territory")
    return Model(name, MARTS, parents, transform=transform, cluster_by=cluster_by)


# Models depend only on earlier stages, so the models within a stage can be built in parallel.
BUILD_STAGES = (
    tuple(
        Model(dataset.staging_model, STAGING, dataset=dataset) for dataset in DATASETS
    ),
    (
        Model(
            "unemployment_rate",
            INTERMEDIATE,
            ("stg_benefits", "stg_population"),
            view=intermediate.UNEMPLOYMENT_RATE_SQL,
        ),
        Model(
            "offers_enriched",
            INTERMEDIATE,
            ("stg_offers", "stg_population"),
            view=intermediate.OFFERS_ENRICHED_SQL,
            summary=lambda offers, population: marts.monthly_offers(
                offers.filter(intermediate.IS_COLLECTED_DETAIL)
            ),
        ),
        Model(
            "dim_territory", MARTS, ("stg_offers",), transform=dimensions.dim_territory
        ),
        Model(
            "dim_age_band",
            MARTS,
            ("stg_population",),
            transform=dimensions.dim_age_band,
        ),
    ),
    (
        _define_mart(
            "mart_territory_snapshot", marts.territory_snapshot, cluster_by=TERRITORY
        ),
        _define_mart(
            "mart_imbalance",
            marts.imbalance,
            cluster_by=("annee_mois", "code_departement"),
        ),
        _define_mart(
            "mart_monthly_evolution",
            marts.monthly_evolution,
            cluster_by=("annee_mois", "code_departement"),
        ),
    ),
)

MODELS = {model.name: model for build_stage in BUILD_STAGES for model in build_stage}


def get_affected_models(datasets: Iterable[Dataset]) -> list[str]:
    """Return the names of the staging models for `datasets` and all downstream models, in build order."""
    affected = {dataset.staging_model for dataset in datasets}
    for model in MODELS.values():
        if affected.intersection(model.parents):
            affected.add(model.name)
    return [name for name in MODELS if name in affected]


def register_models(warehouse: Warehouse) -> None:
    """Register all models in the session catalog. Builds do this automatically; new sessions without a metastore must call it."""
    for model in MODELS.values():
        model.register(warehouse)
