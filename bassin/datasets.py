"""Definitions of the four source datasets: schema, collection schedule and API pagination."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column

from bassin.functions.columns import case_when


class FieldType(Enum):
    """The Spark SQL type that a JSON field is cast to."""

    TEXT = "string"
    WHOLE = "bigint"
    DECIMAL = "double"
    MONTH = "date"


class PaginationMode(Enum):
    """How an API paginates a year of records: by offset up to a reported total, or by page number."""

    OFFSET = "offset"
    NUMBERED = "numbered"


@dataclass(frozen=True)
class Field:
    """A typed column. `nested_path` is its dotted path in the JSON record, if different from its name."""

    name: str
    kind: FieldType = FieldType.TEXT
    nested_path: str | None = None

    @property
    def path(self) -> str:
        return self.nested_path or self.name


@dataclass(frozen=True)
class Dataset:
    """Schema and collection settings for a source dataset.

    `period`, `area` and `measure` name the time, geography and metric fields. The API serves data
    from `first_year` onwards, in pages of `page_size` records under `records_key`. `dropped_keys`
    are removed from each record during collection. The scheduled build starts
    `hours_until_build` hours after 00:00 on a collection day.
    """

    name: str
    fields: tuple[Field, ...]
    period: str
    area: str
    measure: str
    frequency: str = "monthly"
    paging: PaginationMode = PaginationMode.OFFSET
    page_size: int = 100
    records_key: str = "results"
    first_year: int = 1995
    dropped_keys: tuple[str, ...] = ()
    hours_until_build: int = 3

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def staging_model(self) -> str:
        return f"stg_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def only(self, *columns: str) -> "Dataset":
        """Return a copy with only these fields, since Spark cannot prune the JSON parse schema itself."""
        return replace(self, fields=tuple(map(self.field, columns)))

    def with_text_periods(self) -> "Dataset":
        """Return a copy that reads month fields as raw strings, without validating them."""
        fields = (
            (
                replace(field, kind=FieldType.TEXT)
                if field.kind is FieldType.MONTH
                else field
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


BENEFITS = Dataset(
    name="benefits",
    fields=(
        Field("aj_moy", FieldType.DECIMAL),
        Field("annee_mois", FieldType.MONTH),
        Field("code_departement"),
        Field("departement"),
        Field("depense", FieldType.DECIMAL),
        Field("duree_moy", FieldType.WHOLE),
        Field("fdd", FieldType.WHOLE),
        Field("montant_indemnisation_net_tous", FieldType.DECIMAL),
        Field("montant_indemnisation_net_travaille", FieldType.DECIMAL),
        Field("montant_indemnisation_net_travaille_pas", FieldType.DECIMAL),
        Field("nb_alloc", FieldType.WHOLE),
        Field("nb_indemnises", FieldType.WHOLE),
        Field("nb_indemnises_aref", FieldType.WHOLE),
        Field("nb_indemnises_asp", FieldType.WHOLE),
        Field("nb_od", FieldType.WHOLE),
        Field("nb_od_ini", FieldType.WHOLE),
        Field("nb_reprises", FieldType.WHOLE),
        Field("part_travail", FieldType.DECIMAL),
        Field("part_travail_ind", FieldType.DECIMAL),
        Field("region"),
    ),
    period="annee_mois",
    area="code_departement",
    measure="nb_alloc",
    dropped_keys=("geo_departement", "geo_centre"),
)

OFFERS = Dataset(
    name="offers",
    fields=(
        Field("code_departement"),
        Field("code_region"),
        Field("date", FieldType.MONTH),
        Field("departement"),
        Field("nombre_d_offres_d_emploi", FieldType.WHOLE),
        Field("qualification"),
        Field("region"),
        Field("type_d_emploi"),
        Field("type_d_offre_d_emploi"),
        Field("type_de_donnees"),
    ),
    period="date",
    area="code_departement",
    measure="nombre_d_offres_d_emploi",
)

JOBSEEKERS = Dataset(
    name="jobseekers",
    fields=(
        Field("age_detaille"),
        Field("categorie"),
        Field("champ"),
        Field("date", FieldType.MONTH),
        Field("nombre_de_demandeurs_d_emploi", FieldType.WHOLE),
        Field("type_de_donnees"),
    ),
    period="date",
    area="champ",
    measure="nombre_de_demandeurs_d_emploi",
)

POPULATION = Dataset(
    name="population",
    fields=(
        Field("age", nested_path="dimensions.AGE"),
        Field("geo", nested_path="dimensions.GEO"),
        Field("rp_measure", nested_path="dimensions.RP_MEASURE"),
        Field("sex", nested_path="dimensions.SEX"),
        Field("time_period", nested_path="dimensions.TIME_PERIOD"),
        Field("obs_value_niveau", FieldType.DECIMAL, "measures.OBS_VALUE_NIVEAU.value"),
    ),
    period="time_period",
    area="geo",
    measure="obs_value_niveau",
    frequency="yearly",
    paging=PaginationMode.NUMBERED,
    page_size=1000,
    records_key="observations",
    first_year=2020,
    hours_until_build=26,
)

DATASETS = (BENEFITS, OFFERS, JOBSEEKERS, POPULATION)
MONTHLY_DATASETS = (BENEFITS, OFFERS, JOBSEEKERS)


def get_dataset(name: str) -> Dataset:
    for dataset in DATASETS:
        if dataset.name == name:
            return dataset
    raise ValueError(
        f"unknown source {name!r}; expected one of {[dataset.name for dataset in DATASETS]}"
    )


def per_source(
    get_value: Callable[[Dataset], object], datasets: Iterable[Dataset] = DATASETS
) -> Column:
    """Build a CASE expression that maps each row's `source_name` to the value or column for that dataset."""
    return case_when(
        "source_name", {dataset.name: get_value(dataset) for dataset in datasets}
    )
