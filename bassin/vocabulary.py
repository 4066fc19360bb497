"""Key columns and category values as published by the source services, and related business thresholds."""

# Key columns for territories and their monthly metrics, and the territory dimension columns.
TERRITORY = ("code_departement",)
TERRITORY_MONTH_KEY = ("code_departement", "annee_mois")
TERRITORY_COLUMNS = ("code_departement", "departement", "code_region", "region")

# The compensated-unemployment rate: claimants as a percentage of the working-age population.
RATE_COLUMN = "taux_chomage_indemnise"

# Monthly spending metrics: the amount spent, the mean daily allowance and the number of paid claimants.
SPENDING_COLUMNS = ("depense", "aj_moy", "nb_indemnises")

# Job offer types.
COLLECTED_OFFERS = "Offres d'emploi collectées"
FILLED_OFFERS = "Offres d'emploi satisfaites"
OFFER_TYPES = (COLLECTED_OFFERS, FILLED_OFFERS)

# Job types; the last one is the published sum of the others.
TOTAL = "Total"
JOB_TYPES = (
    "Emplois durables (plus de 6 mois)",
    "Emplois temporaires (1 à 6 mois)",
    "Emplois occasionnels (moins d'1 mois)",
    TOTAL,
)

# Key columns for a published offer series and for a single record within it.
OFFER_SERIES_KEY = (
    "code_departement",
    "type_d_offre_d_emploi",
    "type_d_emploi",
    "qualification",
)
OFFER_RECORD_KEY = ("date", *OFFER_SERIES_KEY)

# Job-seeker categories; a combined category's code concatenates the codes of its members.
SINGLE_CATEGORIES = ("A", "B", "C", "D", "E")
COMBINED_CATEGORIES = ("ABC", "ABCDE")

# Adjustment types: raw counts, or seasonally adjusted by the publisher.
UNADJUSTED = "Brutes"
ADJUSTED = "CVS"

# Census age bands: the five that partition the population, labelled and in display order, then the rest.
AGE_BAND_LABELS = {
    "Y_LT15": "Moins de 15 ans",
    "Y15T24": "15 à 24 ans",
    "Y25T54": "25 à 54 ans",
    "Y55T64": "55 à 64 ans",
    "Y_GE65": "65 ans et plus",
}
MAIN_AGE_BANDS = tuple(AGE_BAND_LABELS)
WORKING_AGE_BANDS = ("Y15T24", "Y25T54", "Y55T64")
OVERLAPPING_AGE_BANDS = ("Y_LT20", "Y20T64", "Y25T39", "Y40T54", "Y65T79", "Y_GE80")

# Census codes for totals ("all ages" or "both sexes"), for sex, and for the population measure.
CENSUS_TOTAL = "_T"
MEN, WOMEN = "M", "F"
SEXES = (MEN, WOMEN, "T", CENSUS_TOTAL)
POPULATION_MEASURE = "POP"

# A compensated-unemployment rate above this percentage raises an alert.
ALERT_THRESHOLD = 12.0
