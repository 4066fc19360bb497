"""Seasonal and calendar adjustment of the job-seeker and offer series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, isnull, lit, when, zeroifnull

from bassin.datasets import JOBSEEKERS, OFFERS, Dataset
from bassin.functions.arithmetic import last_loaded_value_where, percent_change, ratio
from bassin.operators.seasonality import shrink_to_group_mean, estimate_seasonal_effects
from bassin.vocabulary import ADJUSTED, OFFER_SERIES_KEY, UNADJUSTED

SERIES_KEYS = ("source_name", "area", "category", "segment", "qualification")


def seasonally_adjust(
    jobseekers: DataFrame, offers: DataFrame, holidays: Sequence[date] = ()
) -> DataFrame:
    """Return each unadjusted value with its seasonal and calendar factors, adjusted value and any published equivalent.

    For job seekers, `category` is the category and `segment` the age band; for offers, they are the
    offer type and the job type. Each series is adjusted directly, so adjusted totals may differ from
    the sum of their adjusted components. Published adjusted values are used for comparison, never for fitting.
    """
    # Seasonality depends on age for job seekers (school leavers, retirements) and on the local economy for offers.
    family = when(col("source_name") == JOBSEEKERS.name, col("segment")).otherwise(
        col("area")
    )
    effects = estimate_seasonal_effects(
        _get_latest_series_values(jobseekers, offers), SERIES_KEYS, holidays
    ).withColumn("family", family)
    seasonal_factor = exp(zeroifnull("seasonal"))
    calendar_factor = exp("calendar")
    adjusted = ratio("value", seasonal_factor * calendar_factor)
    pattern = (
        when(isnull("seasonal"), "none")
        .when(col("own_weight") >= 0.5, "own")
        .otherwise("family")
    )
    return shrink_to_group_mean(effects, ["source_name", "family"]).select(
        *SERIES_KEYS,
        col("month").alias("date"),
        col("value").alias("unadjusted"),
        seasonal_factor.alias("seasonal_factor"),
        calendar_factor.alias("calendar_factor"),
        adjusted.alias("adjusted"),
        pattern.alias("pattern"),
        col("published").alias("published_adjusted"),
        percent_change(adjusted, "published").alias("gap_pct"),
    )


def _get_latest_series_values(jobseekers: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the last loaded unadjusted `value` and `published` adjusted value for each series and month."""
    adjustment_type = col("type_de_donnees")
    return (
        _to_series_schema(
            jobseekers, JOBSEEKERS, ("champ", "categorie", "age_detaille")
        )
        .unionByName(
            _to_series_schema(offers, OFFERS, OFFER_SERIES_KEY),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            last_loaded_value_where(adjustment_type == UNADJUSTED, "figure").alias(
                "value"
            ),
            last_loaded_value_where(adjustment_type == ADJUSTED, "figure").alias(
                "published"
            ),
        )
        .filter("value IS NOT NULL")
    )


def _to_series_schema(
    staged: DataFrame, dataset: Dataset, keys: tuple[str, ...]
) -> DataFrame:
    return staged.select(
        lit(dataset.name).alias("source_name"),
        *(col(key).alias(name) for key, name in zip(keys, SERIES_KEYS[1:])),
        col(dataset.period).alias("month"),
        col(dataset.measure).alias("figure"),
        "type_de_donnees",
        "record_id",
    ).dropna()
