"""Aggregations by area, period and category.

Rollups pre-aggregate to their finest grain, so only those few rows are expanded into the coarser grouping sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    isnotnull,
    percentile_approx,
    when,
    year,
)

from bassin.datasets import OFFERS
from bassin.functions.arithmetic import ratio, sum_where
from bassin.operators.latest import latest_per_key
from bassin.vocabulary import (
    COLLECTED_OFFERS,
    FILLED_OFFERS,
    RATE_COLUMN,
    SPENDING_COLUMNS,
    TERRITORY_MONTH_KEY,
    TOTAL,
)

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def regional_curve(monthly_series: DataFrame) -> DataFrame:
    """Aggregate monthly claimants, offers and the population-weighted rate at regional and national level."""
    return (
        monthly_series.filter("annee_mois IS NOT NULL")
        .groupBy("annee_mois", "code_region", "code_departement")
        .agg(
            F.sum("nb_alloc").alias("claimants"),
            F.sum("nb_offres_collectees").alias("offers"),
            sum_where(isnotnull(RATE_COLUMN), "nb_alloc").alias("rated_claimants"),
            sum_where(isnotnull(RATE_COLUMN), "population_active").alias(
                "rated_population"
            ),
        )
        .groupingSets(
            [["annee_mois", "code_region"], ["annee_mois"]], "annee_mois", "code_region"
        )
        .agg(
            when(grouping("code_region") == 1, "national")
            .otherwise("region")
            .alias("area_level"),
            count("*").alias("territories"),
            F.sum("claimants").alias("nb_alloc"),
            F.sum("offers").alias("nb_offres_collectees"),
            ratio(F.sum("rated_claimants"), F.sum("rated_population"), scale=100).alias(
                "rate"
            ),
        )
        .select(
            "annee_mois",
            "area_level",
            "code_region",
            "territories",
            "nb_alloc",
            "nb_offres_collectees",
            "rate",
        )
    )


def pivot_imbalance_by_month(imbalance: DataFrame) -> DataFrame:
    """Pivot the mean score to one row per territory and year, with month columns m01 to m12."""
    month = F.month("annee_mois")
    score = col("score_desequilibre")
    return (
        imbalance.filter("annee_mois IS NOT NULL")
        .groupBy("code_departement", year("annee_mois").alias("annee"), "departement")
        .agg(
            *(
                avg(when(month == month_number, score)).alias(f"m{month_number:02d}")
                for month_number in range(1, 13)
            )
        )
    )


def compute_score_quantiles(imbalance: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and the approximate quantiles of the score for each year."""
    score = col("score_desequilibre")
    quantiles = percentile_approx(score, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        imbalance.filter(score.isNotNull())
        .groupBy(year("annee_mois").alias("annee"))
        .agg(
            count("*").alias("score_count"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def offers_cube(collected_offers: DataFrame) -> DataFrame:
    """Total offers and count territories for all 16 grouping sets; `rolled_up` is the grouping ID bitmask."""
    dimensions = ["annee", "code_region", "type_d_emploi", "qualification"]
    return (
        collected_offers.withColumn("annee", year("date"))
        .groupBy(*dimensions, "code_departement")
        .agg(F.sum(OFFERS.measure).alias("offers"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("offers").alias("offers"),
            count_distinct("code_departement").alias("territories"),
        )
        .select("rolled_up", *dimensions, "offers", "territories")
    )


def roll_up_spending(benefits: DataFrame, territories: DataFrame) -> DataFrame:
    """Roll up yearly spending and the daily allowance (weighted by paid claimants) by territory, region and country."""
    rollup_keys = ["annee", "code_region", "code_departement"]
    measures = ["spending", "paid_months", "allowances"]
    area_level = (
        when(grouping_id() == 0, "territory")
        .when(grouping_id() == 1, "region")
        .otherwise("national")
    )
    return (
        latest_per_key(
            benefits.dropna(subset=[*TERRITORY_MONTH_KEY, *SPENDING_COLUMNS]),
            TERRITORY_MONTH_KEY,
            SPENDING_COLUMNS,
        )
        .groupBy("code_departement", year("annee_mois").alias("annee"))
        .agg(
            F.sum("depense").alias("spending"),
            F.sum("nb_indemnises").alias("paid_months"),
            F.sum(col("aj_moy") * col("nb_indemnises")).alias("allowances"),
        )
        .join(territories, "code_departement")
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(
            area_level.alias("area_level"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select(
            "annee",
            "area_level",
            "code_region",
            "code_departement",
            "spending",
            "paid_months",
            ratio("spending", "paid_months").alias("spending_per_paid_month"),
            ratio("allowances", "paid_months").alias("daily_allowance"),
        )
    )


def compute_offer_fill_rate(offers: DataFrame) -> DataFrame:
    """Compute the ratio of filled to collected offers per territory, year and job type."""
    offer_type = col("type_d_offre_d_emploi")
    return (
        offers.dropna(subset=["code_departement", "date", OFFERS.measure])
        .filter(
            (col("type_d_emploi") != TOTAL)
            & offer_type.isin(COLLECTED_OFFERS, FILLED_OFFERS)
        )
        .groupBy("code_departement", year("date").alias("annee"), "type_d_emploi")
        .agg(
            sum_where(offer_type == COLLECTED_OFFERS, OFFERS.measure).alias(
                "collected"
            ),
            sum_where(offer_type == FILLED_OFFERS, OFFERS.measure).alias("filled"),
        )
        .withColumn("fill_rate", ratio("filled", "collected"))
    )
