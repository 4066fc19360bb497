import numpy as np
import pytest

from bassin.llm.hnsw import NO_NODE, Graph
from bassin.llm.vector_index import VectorIndex
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import with_placeholder_columns
from tests.support import rows

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, 32))
    if distribution == "clusters":
        points = points / 20 + rng.normal(size=(30, 32))[rng.integers(30, size=count)]
    if distribution == "uneven lengths":
        points *= rng.lognormal(size=(count, 1))
    if distribution == "crowd":
        points[::3] = points[0] + points[::3] / 1000
    return points.astype(np.float32)


def brute_force_knn(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> list[tuple]:
    def find_top_k(query_id: int) -> list[tuple]:
        scores = {
            vec_id: float((vectors[query_id].astype(float) * vector).sum())
            for vec_id, vector in vectors.items()
        }
        ranking = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        return [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranking[:k], start=1)
        ]

    return [match for query_id in query_ids for match in find_top_k(query_id)]


@pytest.mark.parametrize("shape", ["even", "clusters", "uneven lengths", "crowd"])
def test_single_graph_recall_is_at_least_90_percent(shape):
    points = generate_vectors(shape, 3000)
    neighbours = Graph.build(points, degree=16, beam=64).search(points[1::20], beam=160)
    dot_products = points[1::20].astype(float) @ points.T
    top_k_threshold = np.sort(dot_products, axis=1)[:, [-20]]
    assert (
        np.take_along_axis(dot_products, neighbours, axis=1) >= top_k_threshold
    ).sum() >= 0.9 * 20 * len(neighbours)


def test_layer_sizes_decrease_and_edges_stay_within_layer():
    graph = Graph.build(generate_vectors("even", 600), degree=8, beam=32)
    levels = (np.diff(graph.offsets) - 1) // 8 - 2
    assert [np.count_nonzero(levels >= layer) for layer in range(4)] == [600, 75, 9, 1]
    for node, level in enumerate(levels):
        neighbours = graph.neighbours[graph.offsets[node] : graph.offsets[node + 1]]
        for layer, edges in enumerate(
            [neighbours[:16], *neighbours[17:].reshape(level, 8)]
        ):
            edges = edges[edges != NO_NODE]
            assert (
                node not in edges
                and len(set(edges)) == len(edges)
                and (levels[edges] >= layer).all()
            )


def test_sharded_search_has_high_recall_and_breaks_ties_by_lowest_id(spark, tmp_path):
    points = generate_vectors("even", 2400)
    index_path = str(tmp_path / "index")
    points[::3] = points[0]
    vectors_df = create_small_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = brute_force_knn(dict(enumerate(points)), range(0, 2400, 100), 20)
    VectorIndex.build(vectors_df, index_path, shard_size=1000)
    index = VectorIndex.load(spark, index_path)
    assert sorted(
        vec_id for (ids,) in rows(index.nodes, "vec_ids") for vec_id in ids
    ) == list(range(2400))
    assert (
        index.n_shards == 3
        and rows(index.search_exactly(queries_df, 20, block_size=10)) == expected
    )
    actual = rows(index.search(queries_df, 20, block_size=10))
    assert actual[:20] == expected[:20] and len(actual) == len(expected)
    hits = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual} & {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert index.recall(queries_df, 20) == pytest.approx(
        len(hits) / len(expected)
    ) and len(hits) >= 0.9 * len(expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-1.0, 0.5], 3: [3e38, 3e38], 4: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    records = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = with_placeholder_columns(
        create_small_dataframe(spark, records, SCHEMA), "shard score rank"
    )
    expected = brute_force_knn(
        {
            vec_id: np.array(vector, np.float32)
            for vec_id, vector in valid_vectors.items()
        },
        list(valid_vectors),
        20,
    )
    assert rows(VectorIndex.build(vectors_df).search(vectors_df, 20)) == expected


def test_empty_index_returns_no_results(spark):
    single_vector_df = create_small_dataframe(spark, [(1, [1.0])], SCHEMA)
    assert (
        VectorIndex.build(single_vector_df.limit(0))
        .search(single_vector_df, 20)
        .isEmpty()
    )
