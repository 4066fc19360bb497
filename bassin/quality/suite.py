"""The 48 data quality checks that every build runs, declared per model and column."""

from bassin import vocabulary
from bassin.quality.checks import (
    AcceptedValues,
    Check,
    Coverage,
    NoMonthGaps,
    RowCheck,
    Unique,
    not_null,
)

# The number of mainland territories.
MINIMUM_TERRITORIES = 96

RATE_RANGE = RowCheck(
    "rate_range",
    "taux_chomage_indemnise",
    "taux_chomage_indemnise NOT BETWEEN 0 AND 50",
)
SCORE_NON_NEGATIVE = RowCheck(
    "non_negative", "score_desequilibre", "score_desequilibre < 0"
)
MONTH_GAPS = NoMonthGaps("annee_mois", series="code_departement")

CHECKS: dict[str, list[Check]] = {
    "stg_benefits": not_null(
        "annee_mois",
        "code_departement",
        "departement",
        "region",
        "nb_alloc",
        "nb_indemnises",
    ),
    "stg_offers": [
        *not_null(
            "date",
            "code_departement",
            "departement",
            "nombre_d_offres_d_emploi",
            "type_d_offre_d_emploi",
        ),
        AcceptedValues("type_d_offre_d_emploi", vocabulary.OFFER_TYPES),
        AcceptedValues("type_d_emploi", vocabulary.JOB_TYPES),
    ],
    "stg_jobseekers": [
        *not_null("date", "age_detaille", "categorie", "nombre_de_demandeurs_d_emploi"),
        AcceptedValues(
            "categorie", vocabulary.SINGLE_CATEGORIES + vocabulary.COMBINED_CATEGORIES
        ),
    ],
    "stg_population": [
        *not_null("time_period", "geo", "age", "sex", "rp_measure", "obs_value_niveau"),
        AcceptedValues(
            "age",
            (
                *vocabulary.MAIN_AGE_BANDS,
                *vocabulary.OVERLAPPING_AGE_BANDS,
                vocabulary.CENSUS_TOTAL,
            ),
        ),
        AcceptedValues("sex", vocabulary.SEXES),
    ],
    "unemployment_rate": [*not_null("annee_mois", "code_departement"), RATE_RANGE],
    "offers_enriched": not_null("date", "code_departement", "nb_offres_collectees"),
    "dim_territory": [
        *not_null("code_departement", "departement", "region"),
        Unique("code_departement"),
    ],
    "dim_age_band": [
        *not_null("code_tranche_age", "libelle_tranche_age"),
        Unique("code_tranche_age"),
    ],
    "mart_territory_snapshot": [
        *not_null("code_departement"),
        Unique("code_departement"),
        Coverage("code_departement", MINIMUM_TERRITORIES),
    ],
    "mart_imbalance": [*not_null("annee_mois", "code_departement"), SCORE_NON_NEGATIVE],
    "mart_monthly_evolution": [*not_null("annee_mois", "code_departement"), MONTH_GAPS],
}


def get_checks_by_name(model: str, name: str) -> list[Check]:
    return [check for check in CHECKS[model] if check.name == name]
