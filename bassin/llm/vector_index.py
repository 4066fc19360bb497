"""Approximate maximum inner product search that queries one HNSW graph per shard and merges the results.

Inputs need `vec_id` and `embedding` columns; other columns are ignored. Rows are dropped if the id or
vector is null, or if the vector is all zeros or has a null or non-finite component. The rest are
deduplicated on both columns. A query only matches vectors of the same dimension with a different id.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from bassin.llm.batches import (
    to_binary_array,
    hash_values,
    sizes_to_offsets,
    offsets_to_row_indices,
    positions_in_runs,
)
from bassin.llm.hnsw import BATCH, NO_NODE, Graph
from bassin.llm.steps import checkpoint_to_storage
from bassin.storage.scratch import scratch_folder

_NODE_SCHEMA = "shard bigint, dimensions int, node int, vec_ids array<bigint>, embedding array<{}>, neighbours array<int>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded HNSW index. `nodes` has one row per distinct vector in a shard, with its `vec_ids` and its slice of
    the shard's flat `neighbours` array. Duplicate vectors share a node so they cannot saturate neighbour lists.
    """

    nodes: DataFrame
    n_shards: int
    degree: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        location: str | None = None,
        shard_size: int = 16_384,
        degree: int = 24,
        beam: int = 96,
    ) -> "VectorIndex":
        """Build hash-partitioned shards of about `shard_size` vectors and write them to a new `location` or scratch space."""
        spark = vectors.sparkSession
        valid_vectors = _prepare_vectors(vectors)
        location = location or scratch_folder(spark, "index")
        n_shards = max(1, ceil(valid_vectors.count() / shard_size))
        sharded = valid_vectors.withColumn(
            "shard", pmod(xxhash64("vec_id", "embedding"), lit(n_shards))
        )
        schema = _NODE_SCHEMA.format(
            valid_vectors.schema["embedding"].dataType.elementType.simpleString()
        )
        nodes = sharded.groupBy("shard", "dimensions").applyInArrow(
            lambda shard: _build_shard_graph(shard, degree, beam), schema
        )
        nodes.withColumn("degree", lit(degree)).write.parquet(location)
        return cls.load(spark, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "VectorIndex":
        nodes = spark.read.parquet(location)
        max_shard_id, degree = nodes.agg(
            zeroifnull(F.max("shard")), zeroifnull(F.max("degree"))
        ).first()
        return cls(nodes.drop("degree"), max_shard_id + 1, degree)

    def search(
        self, queries: DataFrame, k: int, beam: int = 160, block_size: int = 16_384
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank` (1-based), `vec_id`, `score`.

        Scores are computed in double precision on the original vectors, with ties broken by the smaller id.
        Queries with the same id are ranked together. A wider `beam` improves recall.
        """
        return self._merged(
            queries,
            k,
            block_size,
            partial(_make_graph_searcher, self.degree, max(beam, k + 1)),
        )

    def search_exactly(
        self, queries: DataFrame, k: int, block_size: int = 16_384
    ) -> DataFrame:
        """Run the brute-force equivalent of `search`, used as ground truth for evaluation."""
        return self._merged(
            queries, k, block_size, partial(_make_exact_searcher, k + 1)
        )

    def recall(self, queries: DataFrame, k: int, beam: int = 160) -> float:
        """Return the recall@k of `search`, or 1 if there are no true neighbours."""
        retrieved = (
            self.search(queries, k, beam)
            .select("query_id", "vec_id", lit(1).alias("hit"))
            .distinct()
        )
        ground_truth = self.search_exactly(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def _merged(
        self, queries: DataFrame, k: int, block_size: int, make_searcher: Callable
    ) -> DataFrame:
        """Search each (shard, query block) pair and merge the local top `k` into a global top `k` per query."""
        queries = _prepare_vectors(queries)
        n_blocks = max(1, ceil(queries.count() / block_size))
        query_blocks = queries.withColumn(
            "block", pmod(xxhash64("vec_id", "embedding"), lit(n_blocks))
        )
        group_keys = ("shard", "block", "dimensions")
        grouped = _replicate_rows(self.nodes, "block", n_blocks).groupBy(*group_keys)
        grouped = grouped.cogroup(
            _replicate_rows(query_blocks, "shard", self.n_shards).groupBy(*group_keys)
        )
        matches = grouped.applyInArrow(
            lambda nodes, query_block: _find_top_k_matches(
                nodes, query_block, k, make_searcher
            ),
            "query_id bigint, vec_id bigint, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    embedding_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast(embedding_type)
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = typed_vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return checkpoint_to_storage(
        valid_vectors.distinct().withColumn("dimensions", size("embedding"))
    )


def _replicate_rows(df: DataFrame, replica_col: str, n_replicas: int) -> DataFrame:
    return df.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1).cast("bigint")))
    )


def _to_values_and_offsets(
    list_array: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), sizes_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return _to_values_and_offsets(table["embedding"])[0].reshape(len(table), -1)


def _scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Max-abs scale and cast to float32 so inner products cannot overflow. Scaling preserves neighbour ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard_graph(shard: pa.Table, degree: int, beam: int) -> pa.Table:
    vectors = _to_embedding_matrix(shard)
    ids = shard["vec_id"].to_numpy()
    order = np.lexsort(
        (ids, hash_values(to_binary_array(*_to_values_and_offsets(shard["embedding"]))))
    )
    vectors, ids = vectors[order], ids[order]
    run_starts = np.flatnonzero(
        np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    )
    graph = Graph.build(_scale_vectors(vectors[run_starts]), degree, beam)
    nodes = shard.take(order[run_starts]).drop_columns("vec_id")
    nodes = nodes.append_column(
        "node", pa.array(np.arange(len(run_starts), dtype=np.int32))
    )
    nodes = nodes.append_column(
        "vec_ids", pa.ListArray.from_arrays(np.append(run_starts, len(ids)), ids)
    )
    return nodes.append_column(
        "neighbours", pa.ListArray.from_arrays(graph.offsets, graph.neighbours)
    )


def _make_graph_searcher(
    degree: int, beam: int, nodes: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    graph = Graph(
        _scale_vectors(_to_embedding_matrix(nodes)),
        *_to_values_and_offsets(nodes["neighbours"]),
        degree,
    )
    return lambda queries: graph.search(_scale_vectors(queries, axis=1), beam)


def _make_exact_searcher(
    count: int, nodes: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    ids, offsets = _to_values_and_offsets(nodes["vec_ids"])
    id_order = np.argsort(ids[offsets[:-1]])
    vectors = _to_embedding_matrix(nodes)[id_order].astype(np.float64)
    return lambda queries: id_order[
        np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :count]
    ]


def _find_top_k_matches(
    nodes: pa.Table, query_block: pa.Table, k: int, make_searcher: Callable
) -> pa.Table:
    """Compute exact scores for candidate nodes, expand them to vector ids, and return the top `k` per query."""
    if not len(nodes) or not len(query_block):
        return _MATCH_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    search, vectors, (ids, offsets) = (
        make_searcher(nodes),
        _to_embedding_matrix(nodes),
        _to_values_and_offsets(nodes["vec_ids"]),
    )
    batches = []
    for start in range(0, len(query_block), BATCH):
        query_batch = query_block.slice(start, BATCH)
        queries, query_ids = (
            _to_embedding_matrix(query_batch).astype(np.float64),
            query_batch["vec_id"].to_numpy(),
        )
        candidates = search(queries)
        scores = np.array(
            [
                (vectors[node_indices] * query).sum(axis=1)
                for node_indices, query in zip(candidates, queries)
            ]
        )
        query_indices, scores, candidates = (
            (candidates != NO_NODE).nonzero()[0],
            scores[candidates != NO_NODE],
            candidates[candidates != NO_NODE],
        )

        candidate_indices = offsets_to_row_indices(
            sizes_to_offsets(np.minimum(np.diff(offsets)[candidates], k + 1))
        )
        query_indices = query_indices[candidate_indices]
        scores = scores[candidate_indices]
        vec_ids = ids[
            offsets[candidates[candidate_indices]]
            + positions_in_runs(candidate_indices)
        ]
        order = np.lexsort((vec_ids, -scores, query_indices))
        order = order[vec_ids[order] != query_ids[query_indices[order]]]
        top_k = order[positions_in_runs(query_indices[order]) < k]
        batches.append(
            pa.record_batch(
                [query_ids[query_indices[top_k]], vec_ids[top_k], scores[top_k]],
                _MATCH_SCHEMA,
            )
        )
    return pa.Table.from_batches(batches)
