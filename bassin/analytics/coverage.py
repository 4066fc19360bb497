"""Unemployment benefit coverage of registered job seekers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from bassin.datasets import JOBSEEKERS
from bassin.functions.arithmetic import ratio
from bassin.operators.joins import lookup_join
from bassin.operators.latest import latest_per_key
from bassin.vocabulary import TERRITORY_MONTH_KEY, TOTAL, UNADJUSTED

BENEFIT_COLUMNS = ("region", "nb_alloc", "nb_indemnises")

_AREA_MONTH_KEYS = ["champ", "date"]
_SUM_COLUMNS = ("territories", "nb_alloc", "nb_indemnises")


def compute_benefit_coverage(
    jobseekers: DataFrame, benefits: DataFrame, category: str, areas: DataFrame | None
) -> DataFrame:
    """Compute claimants and paid claimants as a percentage of the job seekers in `category`, by area and month.

    `areas` maps each `champ` to its regions, one row per `region`. If it is None, each area is matched to
    the region of the same name. Both inputs are deduplicated to the last loaded record per key and month.
    """
    is_unadjusted_total = (col("type_de_donnees") == UNADJUSTED) & (
        col("age_detaille") == TOTAL
    )
    totals = jobseekers.dropna().filter(
        is_unadjusted_total & (col("categorie") == category)
    )
    jobseeker_counts = latest_per_key(
        totals, _AREA_MONTH_KEYS, [JOBSEEKERS.measure]
    ).withColumnRenamed(JOBSEEKERS.measure, "jobseekers")

    latest_benefits = latest_per_key(
        benefits.dropna(subset=[*TERRITORY_MONTH_KEY, "nb_alloc"]),
        TERRITORY_MONTH_KEY,
        BENEFIT_COLUMNS,
    )
    latest_benefits = latest_benefits.dropna(subset="region").withColumns(
        {"territories": lit(1), "date": col("annee_mois")}
    )
    claimants = _sum_by_keys(latest_benefits, ["region", "date"])
    if areas is None:
        claimants = claimants.withColumnRenamed("region", "champ")
    else:
        claimants = _sum_by_keys(
            lookup_join(
                claimants, areas.select("region", "champ").distinct(), ["region"]
            ),
            _AREA_MONTH_KEYS,
        )
    return jobseeker_counts.join(claimants, _AREA_MONTH_KEYS, "left").withColumns(
        {
            "territories": zeroifnull("territories"),
            "claimant_pct": ratio("nb_alloc", "jobseekers", scale=100),
            "paid_pct": ratio("nb_indemnises", "jobseekers", scale=100),
        }
    )


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
