from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from bassin.llm import banding
from bassin.llm.batches import generate_odd_multipliers, sizes_to_offsets, splitmix64
from bassin.llm.near_duplicates import (
    WordShingleSimilarity,
    drop_near_duplicates,
    near_duplicate_components,
)
from bassin.llm.similarity_classes import TilingConfig
from bassin.llm.union_find import union_find
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    brute_force_components,
    generate_text,
    build_shingles,
    with_placeholder_columns,
    replace_random_words,
    split_words,
)
from tests.support import rows


def shingles(text: str | None) -> set:
    return build_shingles(split_words(ascii_lower(text)), 5)


def compute_signatures(*shingle_sets: np.ndarray, size: int) -> np.ndarray:
    return WordShingleSimilarity().signatures(
        np.concatenate(shingle_sets),
        sizes_to_offsets(np.array([len(hashes) for hashes in shingle_sets])),
        size,
    )


@pytest.mark.parametrize("n_shingles", [1, 3, 40, 500])
def test_early_stopping_matches_signature_from_all_rounds(n_shingles):
    shingle_hashes = generate_odd_multipliers(n_shingles) * np.uint64(3)
    size = 16
    expected = [[] for _ in range(size)]
    for round_idx, seed in enumerate(generate_odd_multipliers(2 * size)):
        for hash_value in splitmix64(shingle_hashes ^ seed).tolist():
            bin_idx = (
                (hash_value >> 40) * size >> 24
                if round_idx < size
                else round_idx - size
            )
            expected[bin_idx].append(round_idx << 40 | hash_value % 2**40)
    assert compute_signatures(shingle_hashes, size=size)[0].tolist() == list(
        map(min, expected)
    )


@pytest.mark.parametrize("n_shingles", [4, 40, 2000])
def test_jaccard_estimate_is_unbiased_with_no_more_variance_than_independent_hashes(
    n_shingles,
):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(200):
        union = rng.integers(2**64, size=n_shingles, dtype=np.uint64)
        left, right = compute_signatures(
            union[: 3 * n_shingles // 4], union[n_shingles // 4 :], size=128
        )
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.std(estimates) < 1.15 * (0.25 / 128) ** 0.5


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(texts=4)],
    ids=["whole groups", "split groups"],
)
def test_components_match_brute_force(spark, monkeypatch, tiling):
    monkeypatch.setattr(banding, "_ENTRIES_PER_SHARD", 1000)
    words = generate_text("stream", 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 120, 6)
    ]
    variants = [
        replace_random_words(generate_text("crowd", 120), 1 + seed % 3, seed)
        for seed in range(150)
    ]
    unique_words = [f"w{i}" for i in range(104)]
    borderline = [
        " ".join(unique_words),
        " ".join(unique_words[:89]),
        " ".join(unique_words[16:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *sliding_windows,
        *variants,
        *borderline,
        *[generate_text("copy", 30)] * 50,
        "ONE  two\nthree",
        "one two three",
    ]
    Random(0).shuffle(texts)
    expected = [
        (doc_id, len(shingles(texts[doc_id])), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(
            brute_force_components(texts, shingles, "0.85")
        )
    ]
    docs = with_placeholder_columns(
        documents(spark, texts), "tag fingerprint class_id kept"
    )
    assert (
        rows(
            near_duplicate_components(
                docs, WordShingleSimilarity(threshold=0.85), tiling
            )
        )
        == expected
    )
    assert len({expected[texts.index(text)][2] for text in borderline}) == 2


def test_handles_null_and_duplicate_ids(spark):
    ids, texts = zip(
        (None, "a b"),
        (5, "A B"),
        (5, "A B"),
        (7, "a b"),
        (None, "alone"),
        (5, "other"),
        (8, ""),
        (9, ""),
    )
    docs = with_placeholder_columns(documents(spark, texts, ids), "identity rank")
    assert rows(near_duplicate_components(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 5, False),
        *[(5, 5, True)] * 3,
        (7, 5, False),
        (8, 8, True),
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (5, "A B"),
        (5, "other"),
        (8, ""),
        (9, ""),
    ]


def test_empty_input_has_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()


def test_task_emits_at_most_two_entries_per_hot_bucket(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    docs = documents(
        spark, (f"{generate_text(0, 50)}{' ' * i}" for i in range(500))
    ).coalesce(1)
    similarity = WordShingleSimilarity()
    shard_entries_df = docs.withColumn("tag", xxhash64("text")).mapInArrow(
        lambda batches: banding._build_shard_batches(similarity, 4, batches),
        "shard bigint, entries binary",
    )
    n_entries = (
        shard_entries_df.filter("shard >= 0")
        .agg(F.sum(length("entries")) / 16)
        .first()[0]
    )
    assert n_entries == 500 + 2 * similarity.n_bands


def test_union_find_merges_forests_across_tasks(spark):
    nodes = Random(0).sample(range(-1000, 1000), 600)
    chain, star = nodes[:300], nodes[300:]
    edges_df = create_small_dataframe(
        spark,
        [*pairwise(chain), *((star[0], node) for node in star)],
        "node bigint, neighbour bigint",
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert rows(union_find(edges_df, links_per_task=200)) == sorted(expected)
