"""Territory and age-band dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bassin.functions.columns import case_when, nulls_last_sort_key
from bassin.vocabulary import (
    AGE_BAND_LABELS,
    MAIN_AGE_BANDS,
    TERRITORY_COLUMNS,
    WORKING_AGE_BANDS,
)

_DEFAULT_SORT_ORDER = 99


def dim_territory(offers: DataFrame) -> DataFrame:
    """Return one row per territory code in `offers`, keeping the first by region code, name and region name.

    Taking the minimum of a struct requires a sort, so the low-cardinality labels are deduplicated first.
    """
    return (
        offers.filter("code_departement IS NOT NULL")
        .select(*TERRITORY_COLUMNS)
        .distinct()
        .groupBy("code_departement")
        .agg(
            F.min(nulls_last_sort_key("code_region", "departement", "region")).alias(
                "label"
            )
        )
        .select(
            "code_departement", "label.departement", "label.code_region", "label.region"
        )
    )


def dim_age_band(population: DataFrame) -> DataFrame:
    """Return the distinct census age codes in display order. Non-main bands use the code as their label and sort last."""
    age = col("age")
    rank_by_band = {band: rank for rank, band in enumerate(MAIN_AGE_BANDS, start=1)}
    return (
        population.select(age)
        .distinct()
        .select(
            age.alias("code_tranche_age"),
            case_when(age, AGE_BAND_LABELS).otherwise(age).alias("libelle_tranche_age"),
            age.isin(*WORKING_AGE_BANDS)
            .eqNullSafe(True)
            .alias("est_population_active"),
            case_when(age, rank_by_band)
            .otherwise(_DEFAULT_SORT_ORDER)
            .alias("ordre_affichage"),
        )
        .orderBy("ordre_affichage", "code_tranche_age")
    )
