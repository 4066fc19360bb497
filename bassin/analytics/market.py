"""Drivers of labour-market imbalance: geographic mismatch, shift-share analysis of offers, and claimant flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    grouping,
    lit,
    when,
    year,
    zeroifnull,
)

from bassin.datasets import OFFERS
from bassin.functions.arithmetic import ratio, sum_where
from bassin.functions.periods import calendar_month_window, value_at_month_offset
from bassin.operators.frames import shared
from bassin.operators.joins import lookup_join
from bassin.operators.latest import latest_per_key
from bassin.storage.scratch import checkpoint
from bassin.vocabulary import TERRITORY, TERRITORY_MONTH_KEY

FLOW_FIGURES = ("nb_alloc", "nb_od", "nb_reprises", "fdd")

_JOB_TYPE_COLUMNS = ("type_d_emploi", "qualification")


def compute_mismatch_index(panel: DataFrame) -> DataFrame:
    """Compute the monthly share of claimants who would have to move to match the distribution of offers.

    This is the Jackman and Roper (1987) index, computed between territories and between regions.
    The difference between the two is the mismatch that moves within a region would resolve.
    """
    territory_keys = ["annee_mois", "code_region", "code_departement"]
    valid_counts = checkpoint(
        panel.filter("nb_alloc >= 0 AND nb_offres >= 0").select(
            *territory_keys, "nb_alloc", "nb_offres"
        )
    )
    national_totals = valid_counts.groupBy("annee_mois").agg(
        count("*").alias("territories"),
        F.sum("nb_alloc").alias("claimants"),
        F.sum("nb_offres").alias("offers"),
    )
    area_totals = valid_counts.groupingSets(
        [territory_keys, territory_keys[:2]], *territory_keys
    ).agg(
        (grouping("code_departement") == 1).alias("is_region"),
        F.sum("nb_alloc").alias("nb_alloc"),
        F.sum("nb_offres").alias("nb_offres"),
    )
    area_mismatch = (
        F.abs(ratio("nb_alloc", "claimants") - ratio("nb_offres", "offers")) / 2
    )
    return (
        lookup_join(area_totals, national_totals, ["annee_mois"])
        .groupBy(*national_totals.columns)
        .agg(
            sum_where(~col("is_region"), area_mismatch).alias("between_territories"),
            sum_where(col("is_region"), area_mismatch).alias("between_regions"),
        )
    )


def compute_shift_share(collected_offers: DataFrame) -> DataFrame:
    """Decompose each territory's yearly change in offers into three additive effects.

    The national effect is the change expected at the national growth rate, the mix effect is the
    additional change due to the territory's job mix, and the local effect is the residual. Years are
    compared only over the calendar `months` with national data in both, so a partial year does not
    appear as a decline. A year is reported only if the national total is non-zero in both years.
    """
    yearly_offers = shared(_with_previous_year_offers(collected_offers))
    job_type_growth = yearly_offers.groupBy("annee", *_JOB_TYPE_COLUMNS).agg(
        _offer_growth_rate().alias("kind_growth")
    )
    national_growth = (
        yearly_offers.groupBy("annee", "months")
        .agg(when(F.sum("offers") != 0, _offer_growth_rate()).alias("growth"))
        .dropna()
    )
    territory_totals = (
        lookup_join(yearly_offers, job_type_growth, ["annee", *_JOB_TYPE_COLUMNS])
        .groupBy("code_departement", "annee")
        .agg(
            F.sum("offers_before").alias("offers_before"),
            F.sum("offers").alias("offers"),
            F.sum(col("offers_before") * zeroifnull("kind_growth")).alias(
                "expected_change"
            ),
        )
    )
    national_effect = col("offers_before") * col("growth")
    expected_change = col("expected_change")
    return lookup_join(territory_totals, national_growth, ["annee"]).select(
        "code_departement",
        "annee",
        "months",
        "offers_before",
        "offers",
        national_effect.alias("national_effect"),
        (expected_change - national_effect).alias("mix_effect"),
        (col("offers") - col("offers_before") - expected_change).alias("local_effect"),
    )


def compute_claimant_flows(benefits: DataFrame) -> DataFrame:
    """Decompose each monthly change in claimants into entries and exits.

    Entries are new and resumed claims. Exits are not published, so they are derived from the stock-flow
    identity. `exhausted_share` is the share of exits due to exhausted benefit entitlement.
    """
    previous_claimants = col("claimants_before")
    exits = col("exits")
    return (
        latest_per_key(
            benefits.dropna(subset=[*TERRITORY_MONTH_KEY, "nb_alloc"]),
            TERRITORY_MONTH_KEY,
            FLOW_FIGURES,
        )
        .withColumn(
            "claimants_before",
            value_at_month_offset(
                "nb_alloc", -1, calendar_month_window(TERRITORY, "annee_mois")
            ),
        )
        .withColumn("entries", col("nb_od") + col("nb_reprises"))
        .withColumn("exits", previous_claimants + col("entries") - col("nb_alloc"))
        .select(
            *TERRITORY_MONTH_KEY,
            "nb_alloc",
            "entries",
            "exits",
            ratio(exits, previous_claimants).alias("exit_rate"),
            when(exits > 0, ratio("fdd", exits)).alias("exhausted_share"),
        )
    )


def _with_previous_year_offers(collected_offers: DataFrame) -> DataFrame:
    """Sum `offers` and prior-year `offers_before` per territory, job type and year; a missing side counts as 0."""
    group_keys = ["code_departement", *_JOB_TYPE_COLUMNS]
    value = col("value")
    year_offset = col("years_on")
    monthly_offers = checkpoint(
        collected_offers.dropna(subset=["code_departement", "date", OFFERS.measure])
        .groupBy(*group_keys, "date")
        .agg(F.sum(OFFERS.measure).alias("value"))
    )
    shifted_offers = monthly_offers.withColumn("years_on", explode(lit([0, 1])))
    shifted_offers = shifted_offers.withColumn(
        "month", add_months("date", 12 * year_offset)
    )
    comparable_months = (
        shifted_offers.groupBy("month", year("month").alias("annee"))
        .agg((F.min(year_offset) != F.max(year_offset)).alias("is_in_both"))
        .filter("is_in_both")
        .withColumn("months", count("*").over(Window.partitionBy("annee")).cast("int"))
    )
    return (
        shifted_offers.join(broadcast(comparable_months), "month")
        .groupBy(*group_keys, "annee", "months")
        .agg(
            F.sum(value * (1 - year_offset)).alias("offers"),
            F.sum(value * year_offset).alias("offers_before"),
        )
    )


def _offer_growth_rate() -> Column:
    return ratio(F.sum("offers"), F.sum("offers_before")) - 1
