"""K-means clustering of local labour markets by each territory's median rate, allowance and offer density."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    ln,
    median,
    stddev_pop,
    when,
)

from bassin.operators.parallelism import map_concurrently
from bassin.storage.scratch import checkpoint
from bassin.vocabulary import RATE_COLUMN

_FEATURE_COLUMNS = ("median_rate", "median_allowance", "median_log_density")
_RESTARTS = 8
_TERRITORIES_PER_TASK = 20_000


def cluster_territories(panel: DataFrame, n_clusters: int) -> DataFrame:
    """Return each territory's three median features and `cluster_id`. Clusters are numbered by ascending rate."""
    territory_features = checkpoint(_build_territory_features(panel))
    n_territories, *moments = territory_features.agg(
        count("*"), *map(_mean_and_stddev, _FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in moments):
        return territory_features.withColumn("cluster_id", lit(0))
    scaled = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
    ]
    # K-means initialisation depends on partitioning and row order, so pin both for reproducibility.
    points = checkpoint(
        territory_features.repartition(
            2 + n_territories // _TERRITORIES_PER_TASK, "code_departement"
        )
        .sortWithinPartitions("code_departement")
        .withColumn("features", array_to_vector(array(scaled)))
    )
    models = map_concurrently(
        panel.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed).fit(points),
        range(_RESTARTS),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / n_territories, 9)
    )
    ranks = np.argsort(
        np.lexsort(np.array(best_model.clusterCenters()).round(9).T[::-1])
    )
    cluster_id = get(lit(ranks.tolist()), "prediction").alias("cluster_id")
    return best_model.transform(points).select(*territory_features.columns, cluster_id)


def _build_territory_features(panel: DataFrame) -> DataFrame:
    log_density = ln(1000.0 * col("nb_offres") / col("population_active"))
    return (
        panel.dropna(subset=[RATE_COLUMN, "aj_moy"])
        .filter("nb_offres > 0 AND population_active > 0")
        .groupBy("code_departement")
        .agg(
            *(
                median(column).alias(feature)
                for column, feature in zip(
                    (RATE_COLUMN, "aj_moy", log_density), _FEATURE_COLUMNS
                )
            )
        )
    )


def _mean_and_stddev(trait: str) -> Column:
    """Return a feature's [mean, stddev]. The stddev is null for a constant feature, to avoid floating-point noise."""
    return array(avg(trait), when(F.min(trait) < F.max(trait), stddev_pop(trait)))
