"""Exact k-nearest-neighbour search without an all-pairs comparison.

A k-d tree fitted to a sample partitions the space into cells with similar point counts. Each point first
searches its home cell to bound the distance to its neighbours, then searches only cells within that radius.
A task keeps one cell's reference points in memory and streams any number of queries against them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    col,
    collect_list,
    flatten,
    posexplode,
    row_number,
    sort_array,
)

from bassin.operators.joins import lookup_join
from bassin.storage.scratch import checkpoint

_SAMPLES_PER_CELL = 16
_MAX_CELLS = 1 << 16
_DISTANCE_BATCH_SIZE = 1 << 18
_MATCH_SCHEMA = (
    "vector array<double>, home int, neighbours array<string>, distances array<double>"
)


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 1024) -> DataFrame:
    """Return the `k` nearest other points for each (id, vector) point, as (id, rank, neighbour, distance)."""
    points = checkpoint(points)
    # Deduplicate vectors so each is searched once. Keep k + 1 ids per vector, since one may be the query point's own.
    unique_vectors = checkpoint(
        points.withColumn(
            "rank", row_number().over(Window.partitionBy("vector").orderBy("id"))
        )
        .where(col("rank") <= k + 1)
        .groupBy("vector")
        .agg(array_sort(collect_list("id")).alias("ids"))
    )
    if (vector_count := unique_vectors.count()) == 0:
        return points.selectExpr("id", "0 AS rank", "id AS neighbour", "0D AS distance")
    tree = _build_cells_from_sample(unique_vectors, vector_count, cell_size)

    def assign_home_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=tree.homes(np.stack(batch.vector)))

    def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radii = np.array(
                [
                    distances[k] if len(distances) > k else np.inf
                    for distances in batch.distances
                ]
            )
            row_indices, candidate_cells = tree.within(np.stack(batch.vector), radii)
            queries = (
                batch[["vector", "home"]].iloc[row_indices].assign(cell=candidate_cells)
            )
            yield queries[queries.cell != queries.home]

    references = checkpoint(
        unique_vectors.mapInPandas(
            assign_home_cells, "vector array<double>, ids array<string>, cell int"
        )
    )
    home_knn = checkpoint(
        _search_cells(
            references, references.selectExpr("vector", "cell AS home", "cell"), k + 1
        )
    )
    nearby_knn = _search_cells(
        references,
        home_knn.mapInPandas(route_queries, "vector array<double>, home int, cell int"),
        k + 1,
    )
    candidates = flatten(collect_list(arrays_zip("distances", "neighbours")))
    knn = (
        home_knn.unionByName(nearby_knn)
        .groupBy("vector")
        .agg(F.slice(sort_array(candidates), 1, k + 1).alias("best"))
    )
    non_self_matches = F.filter("best", lambda match: match.neighbours != col("id"))
    return (
        lookup_join(points, knn, ["vector"])
        .select(
            "id", posexplode(F.slice(non_self_matches, 1, k)).alias("position", "match")
        )
        .selectExpr(
            "id",
            "position + 1 AS rank",
            "match.neighbours AS neighbour",
            "match.distances AS distance",
        )
    )


@dataclass(frozen=True)
class _Cells:
    """A complete k-d tree over the principal axes; node n has children 2n and 2n + 1."""

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "_Cells":
        centred = sample - sample.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred)[1]
        axes = np.zeros(1 << depth, int)
        thresholds = np.zeros(1 << depth)
        points_by_node = {1: sample @ rotation}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = (
                    np.abs(points - np.median(points, axis=0)).mean(axis=0).argmax()
                )
                thresholds[node] = np.median(points[:, axes[node]])
            is_above = points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(rotation, axes, thresholds)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        rotated = vectors @ self.rotation
        nodes = np.ones(len(vectors), int)
        while nodes[0] < len(self.cuts):
            nodes = 2 * nodes + (
                rotated[np.arange(len(nodes)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and cell ids for every cell within each vector's search radius."""
        rotated = vectors @ self.rotation
        padded_radii = radii + 1e-12 * np.linalg.norm(rotated, axis=1)
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), int)
        cell_offsets = np.zeros_like(rotated)
        while nodes[0] < len(self.cuts):
            split_offsets = rotated[rows, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offsets
            visit_far = np.linalg.norm(far_offsets, axis=1) <= padded_radii[rows]
            near_nodes = 2 * nodes + (split_offsets > 0)
            rows = np.concatenate([rows, rows[visit_far]])
            nodes = np.concatenate([near_nodes, near_nodes[visit_far] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[visit_far]])
        return rows, nodes


def _build_cells_from_sample(
    unique_vectors: DataFrame, vector_count: int, cell_size: int
) -> _Cells:
    """Fit the k-d tree sent to tasks. `_MAX_CELLS` bounds the sample and tree sizes; beyond it, cells grow instead."""
    cores = unique_vectors.sparkSession.sparkContext.defaultParallelism
    target_cells = min(
        max(
            vector_count // cell_size,
            min(cores, vector_count // (2 * _SAMPLES_PER_CELL)),
            1,
        ),
        _MAX_CELLS,
    )
    depth = (target_cells - 1).bit_length()
    sample = unique_vectors.select("vector").sample(
        min(1.0, 2 * (_SAMPLES_PER_CELL << depth) / vector_count), seed=0
    )
    return _Cells.fit(np.stack(sample.toArrow()["vector"].to_numpy()), depth)


def _search_cells(references: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest reference ids in each query's target cell, ordered by distance."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell_points = None
        for batch in batches:
            for cell, rows in batch.groupby("cell", sort=False):
                new_points = rows[rows.home.isna()].explode("ids")
                cell_points = (
                    new_points
                    if cell_points is None
                    else pd.concat([cell_points[cell_points.cell == cell], new_points])
                )
                if len(cell_points):
                    yield from _find_nearest_in_cell(
                        rows[rows.home.notna()], cell_points, k
                    )

    combined_df = references.unionByName(queries, allowMissingColumns=True)
    return (
        combined_df.repartition("cell")
        .sortWithinPartitions("cell", "home", "ids")
        .mapInPandas(search_partition, _MATCH_SCHEMA)
    )


def _find_nearest_in_cell(
    queries: pd.DataFrame, references: pd.DataFrame, k: int
) -> Iterator[pd.DataFrame]:
    ref_vectors = np.stack(references.vector)
    ids = references.ids.to_numpy()
    k = min(k, len(ids))
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries.iloc[start : start + batch_size]
        squared_distances = sum(
            (query[:, None] - ref) ** 2
            for query, ref in zip(np.stack(batch.vector).T, ref_vectors.T)
        )
        nearest = np.argpartition(squared_distances, k - 1, axis=1)[:, :k]
        nearest = np.take_along_axis(
            nearest,
            np.take_along_axis(squared_distances, nearest, axis=1).argsort(axis=1),
            axis=1,
        )
        distances = np.sqrt(np.take_along_axis(squared_distances, nearest, axis=1))
        yield batch[["vector", "home"]].assign(
            neighbours=list(ids[nearest]), distances=list(distances)
        )
