"""Distributed union-find: build a spanning forest per bounded partition of edges, then merge the forests."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bassin.llm.steps import checkpoint_to_storage
from bassin.operators.components import find_component_roots

EDGE_SCHEMA = "node bigint, neighbour bigint"


def union_find(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Map each `node` in `edges` to its `root`, the smallest node in its connected component. Roots have no row.

    Trees that share a node across partitions are merged by star contraction, which never collects
    a whole component in one task.
    """
    edges = checkpoint_to_storage(edges)
    n_partitions = max(1, ceil(edges.count() / links_per_task))
    return find_component_roots(
        edges.repartition(n_partitions).mapInArrow(_build_partition_forest, EDGE_SCHEMA)
    )


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same components, linking each node to its component's smallest node."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = endpoint_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        needs_union = parent[left] != parent[right]
        left = parent[left[needs_union]]
        right = parent[right[needs_union]]
    is_child = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_child], "neighbour": nodes[parent[is_child]]}
    )


def _build_partition_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield build_spanning_forest(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )
