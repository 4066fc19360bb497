"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows logarithmically with the longest path, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bassin.operators.joins import lookup_join
from bassin.storage.scratch import checkpoint


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each node in a (node, neighbour) edge list to its `root`, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    edges = checkpoint(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    return oriented_edges.filter("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("neighbour AS node", "node AS neighbour"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return node_stats.filter("smallest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("neighbour").alias("smallest"))
        .withColumnRenamed("node", "neighbour")
    )
    joined_df = lookup_join(edges, min_neighbours, ["neighbour"], "left")
    return joined_df.selectExpr(
        "node", "coalesce(smallest, neighbour) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    joined_df = lookup_join(edges, min_neighbours, ["node"])
    return joined_df.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()
