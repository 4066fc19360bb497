"""Reconciliation checks for duplicates and inconsistent totals in the published data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from bassin.datasets import JOBSEEKERS, OFFERS
from bassin.functions.arithmetic import last_loaded_value_where, sum_where
from bassin.vocabulary import (
    COMBINED_CATEGORIES,
    OFFER_RECORD_KEY,
    SINGLE_CATEGORIES,
    TOTAL,
)


def duplicate_offer_cells(offers: DataFrame) -> DataFrame:
    """Return duplicated offer keys, with the excess offers contributed by all but the latest record."""
    value = col(OFFERS.measure)
    total_value = F.sum(value * col("records"))
    latest_value = max_by(value, "record_id")
    return (
        offers.dropna(subset=OFFER_RECORD_KEY)
        .groupBy(*OFFER_RECORD_KEY, value)
        .agg(count("*").alias("records"), F.max("record_id").alias("record_id"))
        .groupBy(*OFFER_RECORD_KEY)
        .agg(
            F.sum("records").alias("copies"),
            count(value).alias("distinct_values"),
            (zeroifnull(total_value) - zeroifnull(latest_value)).alias("excess_offers"),
        )
        .filter("copies > 1")
    )


def offer_totals(offers: DataFrame) -> DataFrame:
    """Return offer groups whose published total is missing, has no detail rows or differs from the job-type sum."""
    is_total = col("type_d_emploi") == TOTAL
    published = col("published_total")
    detail = col("detail_total")
    problem = (
        when(published.isNull(), "no_total")
        .when(detail.isNull(), "no_detail")
        .otherwise("mismatch")
    )
    return (
        offers.dropna(subset=[*OFFER_RECORD_KEY, OFFERS.measure])
        .groupBy("date", "code_departement", "type_d_offre_d_emploi", "qualification")
        .agg(
            sum_where(is_total, OFFERS.measure).alias("published_total"),
            sum_where(~is_total, OFFERS.measure).alias("detail_total"),
        )
        .filter(~published.eqNullSafe(detail))
        .withColumns({"difference": published - detail, "problem": problem})
    )


def reconcile_jobseeker_categories(jobseekers: DataFrame) -> DataFrame:
    """Return combined job-seeker categories that are missing a member or differ from the sum of their members."""
    group_key = ["date", "champ", "type_de_donnees", "age_detaille"]
    category_values = [
        last_loaded_value_where(col("categorie") == category, JOBSEEKERS.measure).alias(
            category
        )
        for category in SINGLE_CATEGORIES + COMBINED_CATEGORIES
    ]
    is_incomplete = col("members") < length("categorie")
    is_mismatch = col("published") != col("member_sum")
    return (
        jobseekers.dropna()
        .groupBy(*group_key)
        .agg(*category_values)
        .select(
            *group_key, inline(array(*map(_compare_with_members, COMBINED_CATEGORIES)))
        )
        .withColumn(
            "problem", when(is_incomplete, "incomplete").when(is_mismatch, "mismatch")
        )
        .dropna(subset=["published", "problem"])
    )


def _compare_with_members(combined: str) -> Column:
    return struct(
        lit(combined).alias("categorie"),
        col(combined).alias("published"),
        sum(isnotnull(member).cast("int") for member in combined).alias("members"),
        sum(zeroifnull(member) for member in combined).alias("member_sum"),
    )
