"""Territory rankings and comparisons. No ranking sorts a whole month or country in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    format_string,
    grouping,
    row_number,
    sort_array,
    struct,
)

from bassin.operators.joins import lookup_join
from bassin.operators.neighbours import nearest_neighbours
from bassin.operators.ordering import with_position, with_running_total
from bassin.storage.scratch import checkpoint
from bassin.vocabulary import RATE_COLUMN, TERRITORY_MONTH_KEY


def rate_alerts(snapshot: DataFrame, threshold: float) -> DataFrame:
    """Rank the territories whose latest rate is strictly above the threshold, highest rate first."""
    above_threshold = snapshot.filter(col(RATE_COLUMN) > threshold).select(
        "code_departement", "departement", "derniere_periode", RATE_COLUMN
    )
    ranked = with_position(
        above_threshold, "alert_rank", [desc(RATE_COLUMN), "code_departement"]
    )
    return ranked.withColumn("alert_rank", col("alert_rank").cast("int"))


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Format each alert as a line of text, such as "Haute-Lande: 13.5%", highest rate first."""
    line = format_string(
        "%s: %.1f%%", coalesce("departement", "code_departement"), RATE_COLUMN
    )
    return alerts.orderBy("alert_rank").select(line.alias("value"))


def assign_quantile_classes(snapshot: DataFrame, num_classes: int) -> DataFrame:
    """Assign each territory a quantile class, a national rank and a regional rank; equal rates tie.

    Only the distinct rates of each area are sorted, each weighted by its territory count.
    """
    rates = checkpoint(snapshot.select("code_departement", "code_region", RATE_COLUMN))
    rate_counts = (
        rates.dropna(subset=RATE_COLUMN)
        .groupingSets(
            [["code_region", RATE_COLUMN], [RATE_COLUMN]], "code_region", RATE_COLUMN
        )
        .agg(
            (grouping("code_region") == 1).alias("is_national"),
            count("*").alias("tied"),
        )
    )
    running_totals = with_running_total(
        rate_counts,
        "not_lower",
        "tied",
        [desc(RATE_COLUMN)],
        within=["is_national", "code_region"],
    )
    non_null_count = rates.agg(count(RATE_COLUMN)).scalar()
    cumulative_count = col("not_lower")
    rank = (cumulative_count - col("tied") + 1).cast("int")
    map_class = (
        1 + floor(num_classes * (non_null_count - cumulative_count) / non_null_count)
    ).cast("int")
    national_ranks = running_totals.filter("is_national").select(
        RATE_COLUMN, map_class.alias("map_class"), rank.alias("national_rank")
    )
    regional_ranks = running_totals.filter("NOT is_national").select(
        "code_region", RATE_COLUMN, rank.alias("region_rank")
    )
    return lookup_join(
        lookup_join(rates, national_ranks, [RATE_COLUMN], "left"),
        regional_ranks,
        ["code_region", RATE_COLUMN],
        "left",
    )


def rank_top_imbalances(imbalance: DataFrame, top_n: int) -> DataFrame:
    """Return each month's `top_n` scores with the territory's previous-month rank, even if outside the top N.

    Spark applies the rank limit before the shuffle. The previous rank is computed by counting the
    scores ranked at or above the territory's own, for at most `top_n` territories per month.
    """
    scores = checkpoint(
        imbalance.filter("score_desequilibre IS NOT NULL")
        .groupBy("annee_mois", "code_departement", "departement")
        .agg(F.max("score_desequilibre").alias("score_desequilibre"))
        .withColumn("standing", struct(-col("score_desequilibre"), "code_departement"))
    )
    rank = row_number().over(Window.partitionBy("annee_mois").orderBy("standing"))
    top_scores = checkpoint(
        scores.withColumn("score_rank", rank).filter(col("score_rank") <= top_n)
    )
    previous_scores = scores.select(
        add_months("annee_mois", 1).alias("annee_mois"), "code_departement", "standing"
    )
    scores_to_rank = previous_scores.join(
        broadcast(top_scores), list(TERRITORY_MONTH_KEY), "left_semi"
    ).withColumnRenamed("standing", "mark")
    previous_ranks = (
        previous_scores.drop("code_departement")
        .join(broadcast(scores_to_rank), "annee_mois")
        .groupBy(*TERRITORY_MONTH_KEY)
        .agg(
            count_if(col("standing") <= col("mark")).cast("int").alias("previous_rank")
        )
    )
    return top_scores.join(previous_ranks, list(TERRITORY_MONTH_KEY), "left").select(
        "annee_mois",
        "score_rank",
        "code_departement",
        "departement",
        "score_desequilibre",
        "previous_rank",
    )


def find_similar_rate_curves(
    rates: DataFrame, year: int, num_neighbours: int
) -> DataFrame:
    """Find the nearest neighbours by Euclidean distance among territories with all twelve monthly rates for `year`."""
    rate_vectors = (
        rates.filter(F.year("annee_mois") == year)
        .groupBy(col("code_departement").alias("id"))
        .agg(
            sort_array(collect_list(struct("annee_mois", "rate"))).rate.alias("vector")
        )
        .filter("size(vector) = 12")
    )
    return nearest_neighbours(rate_vectors, num_neighbours).toDF(
        "code_departement", "peer_rank", "peer_code", "distance"
    )
