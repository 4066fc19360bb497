"""Tests for the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from bassin.llm.classifier import NeighbourVote, VotingSettings
from bassin.llm.term_vectors import term_vectors
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_placeholder_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id bigint, label int"


def labelled_text(seed: int) -> tuple[str, int]:
    words = generate_text(seed, 40 + seed % 90).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:6] * 12),
    ]
    return (low_quality_texts[seed % 3], 0) if seed % 4 == 0 else (" ".join(words), 1)


TEXTS, TRUTH = zip(*map(labelled_text, range(500)))


@pytest.fixture(scope="module")
def model(spark) -> NeighbourVote:
    labels_df = create_small_dataframe(spark, enumerate(TRUTH[:400]), LABEL_SCHEMA)
    return NeighbourVote.fit(
        documents(spark, TEXTS),
        labels_df,
        VotingSettings(max_examples=300, neighbours=7),
    )


def test_held_out_accuracy_with_capped_training_sample(spark, model):
    scores = rows(
        model.score(documents(spark, TEXTS).filter("doc_id >= 400")), "doc_id", "score"
    )
    assert len(model.labels) == 300
    assert (
        np.mean([(score >= 0.7) == TRUTH[doc_id] for doc_id, score in scores]) >= 0.97
    )


def test_scores_match_per_document_weighted_knn(spark, model):
    mixed_texts = [
        f"{TEXTS[1][:prefix_len]} {TEXTS[4 * prefix_len % 400]}"
        for prefix_len in range(0, 300, 2)
    ]
    docs = with_placeholder_columns(
        documents(spark, EDGE_CASE_TEXTS * 2 + mixed_texts), "score label terms"
    )
    for text, score in rows(model.score(docs.coalesce(1)), "text", "score"):
        latent = (
            term_vectors(pa.array([text or ""]))[0] - model.centre
        ) @ model.projection
        cosines = model.voters @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[:7]
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=cosines[nearest].clip(0) ** 4)
        )


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, ["same text"] * 5 + ["another one", None], [1, 2, 3, 3, None, 5, 6]
    )
    labels_df = create_small_dataframe(
        spark,
        [(1, 1), (2, 0), (3, 1), (3, 0), (None, 1), (5, 0), (6, None), (77, 1)],
        LABEL_SCHEMA,
    )
    model = NeighbourVote.fit(
        with_placeholder_columns(docs, "label"), labels_df, VotingSettings(neighbours=1)
    )
    assert sorted(model.labels) == [0, 0, 0.5, 1]
    assert model.score(docs.filter("doc_id = 1")).first().score == pytest.approx(0.5)


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(0, 1)], 2 / 3)])
def test_falls_back_to_prior_with_too_few_examples(spark, labels, prior):
    docs = documents(spark, ["a", None])
    model = NeighbourVote.fit(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    assert rows(model.score(docs), "score") == [(prior,)] * 2
    assert model.score(documents(spark, [])).isEmpty()
