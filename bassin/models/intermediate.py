"""Intermediate models that join monthly metrics to the same year's working-age population.

The models are defined in SQL because the warehouse registers them as catalog views; the functions below
run the same queries on DataFrames. Like `lookup_join`, they use a struct join key so that a skewed
territory can be split. The census has no null keys, so rows with a null code or month never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, struct, year

from bassin.functions.arithmetic import ratio
from bassin.functions.columns import sql_literal
from bassin.operators.joins import lookup_join
from bassin.vocabulary import (
    CENSUS_TOTAL,
    COLLECTED_OFFERS,
    TERRITORY,
    TERRITORY_MONTH_KEY,
    TOTAL,
    WORKING_AGE_BANDS,
)

# Matches collected offers with a specific job type. Including the published totals would double-count offers.
IS_COLLECTED_DETAIL = f"type_d_offre_d_emploi = {sql_literal(COLLECTED_OFFERS)} AND type_d_emploi != '{TOTAL}'"
OFFER_COUNT_COLUMNS = (
    "type_d_offre_d_emploi",
    "type_d_emploi",
    "nombre_d_offres_d_emploi",
)

CLAIMANT_RATE = "round(try_divide(100D * nb_alloc, population_active), 2)"
OFFER_DENSITY = "round(try_divide(1000D * nb_offres_collectees, population_active), 4)"

# Benefit columns passed through by unemployment_rate, and the grouping keys of offers_enriched.
CLAIMANT_METRICS = (
    "nb_alloc",
    "nb_indemnises",
    "nb_od",
    "nb_reprises",
    "aj_moy",
    "depense",
)
RATE_COLUMNS = (
    "annee_mois",
    "code_departement",
    "departement",
    "region",
    *CLAIMANT_METRICS,
    "duree_moy",
)
OFFER_GRAIN = (
    "date",
    "code_departement",
    "departement",
    "code_region",
    "region",
    "type_d_emploi",
    "qualification",
)

ACTIVE_POPULATION_SQL = f"""
    SELECT geo AS code_departement, try_cast(time_period AS INT) AS annee, sum(obs_value_niveau) AS population_active
    FROM {{stg_population}}
    WHERE sex = '{CENSUS_TOTAL}'
      AND age IN ({", ".join(map(sql_literal, WORKING_AGE_BANDS))})
      AND geo IS NOT NULL
      AND length(time_period) = 4 AND time_period NOT RLIKE '[^0-9]'
    GROUP BY ALL
"""

UNEMPLOYMENT_RATE_SQL = f"""
    SELECT benefits.*, population_active, {CLAIMANT_RATE} AS taux_chomage_indemnise
    FROM (SELECT record_id, {", ".join(RATE_COLUMNS)} FROM {{stg_benefits}}) AS benefits
    LEFT JOIN ({ACTIVE_POPULATION_SQL}) AS census
      ON struct(census.code_departement, census.annee) = struct(benefits.code_departement, year(annee_mois) AS annee)
"""

OFFERS_ENRICHED_SQL = f"""
    SELECT collected.*, population_active, {OFFER_DENSITY} AS offres_pour_1000_actifs
    FROM (
        SELECT {", ".join(OFFER_GRAIN)}, try_sum(nombre_d_offres_d_emploi) AS nb_offres_collectees
        FROM {{stg_offers}}
        WHERE {IS_COLLECTED_DETAIL}
        GROUP BY ALL
    ) AS collected
    LEFT JOIN ({ACTIVE_POPULATION_SQL}) AS census
      ON struct(census.code_departement, census.annee) = struct(collected.code_departement, year(date) AS annee)
"""


def active_population(population: DataFrame) -> DataFrame:
    """Sum the population aged 15 to 64 by territory and year. Records are not filtered by measure."""
    return population.sparkSession.sql(ACTIVE_POPULATION_SQL, stg_population=population)


def unemployment_rate(benefits: DataFrame, population: DataFrame) -> DataFrame:
    """Compute claimants as a percentage of the same year's working-age population for each benefit record."""
    return benefits.sparkSession.sql(
        UNEMPLOYMENT_RATE_SQL, stg_benefits=benefits, stg_population=population
    )


def offers_enriched(offers: DataFrame, population: DataFrame) -> DataFrame:
    """Sum collected offers by month, territory, job type and qualification, and add offers per 1,000 working-age people."""
    return offers.sparkSession.sql(
        OFFERS_ENRICHED_SQL, stg_offers=offers, stg_population=population
    )


def rate_latest_census(
    benefits: DataFrame, working_age_population: DataFrame
) -> DataFrame:
    """Compute each dated benefit record's rate using the latest positive census population as of its year.

    A territory has one census per year, so its history fits in a small array and the as-of lookup
    avoids a range join.
    """
    census_history = (
        working_age_population.filter("population_active > 0")
        .groupBy("code_departement")
        .agg(
            collect_list(
                struct(col("annee").alias("census_year"), "population_active")
            ).alias("censuses")
        )
    )
    eligible_censuses = F.filter(
        "censuses", lambda census: census.census_year <= year("annee_mois")
    )
    return (
        lookup_join(
            benefits.dropna(subset=TERRITORY_MONTH_KEY),
            census_history,
            TERRITORY,
            "left",
        )
        .withColumn("census", array_max(eligible_censuses))
        .select("record_id", *TERRITORY_MONTH_KEY, "nb_alloc", "census.*")
        .withColumn("rate", ratio("nb_alloc", "population_active", scale=100))
    )
