"""Analytics marts.

All marts take the same three inputs: `rates` (the unemployment_rate model), `offers` (the output of
`monthly_offers`) and `territories` (the dimension). Offers are pre-aggregated to one row per territory
and month before being joined to rates, which prevents join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    rint,
    struct,
    try_multiply,
)

from bassin.datasets import OFFERS
from bassin.functions.arithmetic import percent_change, ratio, wide_sum
from bassin.models.intermediate import CLAIMANT_METRICS, OFFER_DENSITY
from bassin.operators.joins import lookup_join
from bassin.operators.latest import latest_per_key
from bassin.operators.ordering import with_previous
from bassin.vocabulary import (
    RATE_COLUMN,
    TERRITORY,
    TERRITORY_COLUMNS,
    TERRITORY_MONTH_KEY,
)

EVOLUTION_COUNTS = ("nb_alloc", "nb_od", "nb_reprises")

_PANEL_METRICS = (*CLAIMANT_METRICS, "population_active", RATE_COLUMN)


def monthly_offers(collected_offers: DataFrame) -> DataFrame:
    """Roll up collected offers from any finer grain to `nb_offres` per territory and month (null on overflow)."""
    return (
        collected_offers.withColumnRenamed("date", "annee_mois")
        .dropna(subset=TERRITORY_MONTH_KEY)
        .groupBy(*TERRITORY_MONTH_KEY)
        .agg(wide_sum(OFFERS.measure).try_cast("bigint").alias("nb_offres"))
    )


def territory_snapshot(
    rates: DataFrame, offers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return the latest metrics for each known territory. Claimants and offers may come from different months."""
    rate_columns = [
        "annee_mois",
        "population_active",
        "nb_alloc",
        "nb_indemnises",
        RATE_COLUMN,
        "aj_moy",
        "depense",
    ]
    return (
        latest_per_key(
            rates.dropna(subset=TERRITORY_MONTH_KEY),
            TERRITORY,
            rate_columns,
            by=struct("annee_mois", "record_id"),
        )
        .join(territories, "code_departement")
        .join(
            latest_per_key(offers, TERRITORY, ["nb_offres"], by="annee_mois"),
            "code_departement",
            "left",
        )
        .select(*TERRITORY_COLUMNS, *rate_columns, "nb_offres")
        .withColumnsRenamed(
            {"annee_mois": "derniere_periode", "nb_offres": "nb_offres_dernier_mois"}
        )
    )


def imbalance(rates: DataFrame, offers: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute the claimant-to-offer ratio and an imbalance score that weights it by the unemployment rate."""
    # Express the weight (1 + rate / 100) in whole basis points to keep rounding ties exact.
    weighted_claimants = col("nb_alloc") * rint(10_000 + 100 * col(RATE_COLUMN))
    return _distinct_monthly_metrics(rates, offers, territories, ["nb_alloc"]).select(
        "annee_mois",
        *TERRITORY_COLUMNS,
        "nb_alloc",
        "nb_offres",
        RATE_COLUMN,
        "population_active",
        ratio("nb_alloc", "nb_offres", decimals=2).alias("ratio_demandeurs_offres"),
        ratio(weighted_claimants, 10_000.0 * col("nb_offres"), decimals=4).alias(
            "score_desequilibre"
        ),
    )


def monthly_series(
    rates: DataFrame, offers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return the evolution mart without its two lag-based columns, which require a sort."""
    return (
        _distinct_monthly_metrics(rates, offers, territories, EVOLUTION_COUNTS)
        .withColumnRenamed("nb_offres", "nb_offres_collectees")
        .select(
            "annee_mois",
            *TERRITORY_COLUMNS,
            *EVOLUTION_COUNTS,
            RATE_COLUMN,
            "population_active",
            "nb_offres_collectees",
        )
        .withColumn("offres_pour_1000_actifs", expr(OFFER_DENSITY))
    )


def monthly_evolution(
    rates: DataFrame, offers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return each territory's time series with offer density and claimant change from the previous row, even across gaps."""
    return with_evolution(monthly_series(rates, offers, territories))


def with_evolution(series: DataFrame) -> DataFrame:
    """Add lagged claimants and percent change to `monthly_series` rows. Requires each territory's full history."""
    order_by = [asc_nulls_last(column) for column in ("annee_mois", *EVOLUTION_COUNTS)]
    return with_previous(
        series, "nb_alloc_mois_precedent", "nb_alloc", order_by, within=TERRITORY
    ).withColumn(
        "evolution_alloc_pct",
        percent_change("nb_alloc", "nb_alloc_mois_precedent", decimals=2),
    )


def claimant_series(benefits: DataFrame) -> DataFrame:
    """Return the most recently loaded non-null `nb_alloc` per territory and month."""
    return latest_per_key(
        benefits.dropna(subset=[*TERRITORY_MONTH_KEY, "nb_alloc"]),
        TERRITORY_MONTH_KEY,
        ["nb_alloc"],
    )


def rate_series(rates: DataFrame) -> DataFrame:
    """Return the most recently loaded non-null `rate` per territory and month."""
    valid_rates = rates.withColumnRenamed(RATE_COLUMN, "rate").dropna(
        subset=["rate", "population_active"]
    )
    return latest_per_key(valid_rates, TERRITORY_MONTH_KEY, ["rate"])


def rate_panel(rates: DataFrame) -> DataFrame:
    """Return metrics per territory and month from the most recently loaded record with a non-null `nb_alloc`."""
    return latest_per_key(
        rates.dropna(subset=[*TERRITORY_MONTH_KEY, "nb_alloc"]),
        TERRITORY_MONTH_KEY,
        _PANEL_METRICS,
    )


def territory_month_panel(
    rates: DataFrame, offers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Enrich `rate_panel` with the region and monthly offers, without double-counting. Unmatched territories are kept."""
    return (
        rate_panel(rates)
        .join(offers, list(TERRITORY_MONTH_KEY), "left")
        .join(
            territories.select("code_departement", "code_region"),
            "code_departement",
            "left",
        )
        .select(*TERRITORY_MONTH_KEY, "code_region", *_PANEL_METRICS, "nb_offres")
    )


def _distinct_monthly_metrics(
    rates: DataFrame,
    offers: DataFrame,
    territories: DataFrame,
    count_columns: Sequence[str],
) -> DataFrame:
    """Deduplicate rates by known territory, month and `count_columns`, and join the monthly offers.

    Per the marts' published definition, offers are multiplied by the number of benefit records
    merged into each row. Use `territory_month_panel` to avoid this double-counting.
    """
    deduplicated = (
        rates.filter("code_departement IS NOT NULL")
        .groupBy(*TERRITORY_MONTH_KEY, *count_columns)
        .agg(
            count("*").alias("copies"),
            F.max(RATE_COLUMN).alias(RATE_COLUMN),
            F.max("population_active").alias("population_active"),
        )
    )
    enriched = lookup_join(
        lookup_join(deduplicated, offers, TERRITORY_MONTH_KEY, "left"),
        territories,
        TERRITORY,
    )
    return enriched.withColumn("nb_offres", try_multiply("nb_offres", "copies"))
