"""Freshness of the source data that feeds the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, year

from bassin.functions.periods import calendar_months_between
from bassin.storage.scratch import checkpoint


def territory_freshness(
    benefits: DataFrame, offers: DataFrame, population: DataFrame
) -> DataFrame:
    """Return each territory's latest period per source, its lag in months, and whether the sources are aligned."""
    # Filter out null territory codes only afterwards, since those rows count towards each source's latest month.
    latest_df = checkpoint(
        benefits.select("code_departement", "annee_mois")
        .unionByName(
            offers.select("code_departement", "date"), allowMissingColumns=True
        )
        .unionByName(
            population.filter("population_active > 0").drop("population_active"),
            allowMissingColumns=True,
        )
        .groupBy("code_departement")
        .agg(
            F.max("annee_mois").alias("last_benefits"),
            F.max("date").alias("last_offers"),
            F.max("annee").alias("last_census"),
        )
    )
    source_max = latest_df.agg(
        struct(
            F.max("last_benefits").alias("benefits"),
            F.max("last_offers").alias("offers"),
        )
    )
    is_aligned = (col("last_benefits") == col("last_offers")) & (
        col("last_census") >= year("last_offers")
    )
    return (
        latest_df.filter(
            "code_departement IS NOT NULL AND coalesce(last_benefits, last_offers) IS NOT NULL"
        )
        .withColumn("newest", source_max.scalar())
        .select(
            "code_departement",
            "last_benefits",
            "last_offers",
            calendar_months_between("last_benefits", "newest.benefits").alias(
                "benefits_lag"
            ),
            calendar_months_between("last_offers", "newest.offers").alias("offers_lag"),
            "last_census",
            is_aligned.eqNullSafe(True).alias("is_aligned"),
        )
    )
