"""The jobs on the sample tables."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from bassin.llm import jobs
from bassin.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import packed, split_words
from tests.llm.test_vector_index import brute_force_knn
from tests.support import assert_matches_sql, rows


@pytest.fixture(scope="module")
def texts(spark, sample) -> dict[int, str]:
    return dict(rows(jobs.read(spark, sample, "documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def quality(spark, sample) -> dict[int, int]:
    return dict(rows(jobs.read(spark, sample, "labels", "doc_id", "quality")))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


def test_language_models_train_on_all_but_held_out_documents(spark, sample, texts):
    scored_rows = jobs.language_model_scores(spark, sample).collect()
    n_train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if assign_fold(doc_id, 10)
    )
    assert {(row.doc_id, row.held_out, row.train_tokens) for row in scored_rows} == {
        (doc_id, assign_fold(doc_id, 10) == 0, n_train_tokens) for doc_id in texts
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in scored_rows)
    assert np.median([row.bits_per_byte for row in scored_rows if row.held_out]) < 2.6


def test_packed_sequence_count_is_within_one_percent_of_optimal(
    spark, sample, token_ids
):
    chunks = jobs.packed_sequences(spark, sample).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            packed(
                [*token_ids[chunk.doc_id], 0][chunk.start : chunk.start + chunk.length]
            )
        )
    n_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.01 * n_tokens / 2048


def test_near_duplicate_groups_match_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, sample), sample, "near_duplicate_groups"
    )


def test_repetition_filter_keeps_high_quality_documents(spark, sample, quality):
    passed = rows(
        jobs.repetition_report(spark, sample).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    assert (
        np.mean([is_kept for doc_id, is_kept in passed if quality.get(doc_id)]) >= 0.99
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample):
    embedding_rows = rows(jobs.read(spark, sample, "embeddings", "vec_id", "embedding"))
    vectors = {vec_id: np.array(vector) for vec_id, vector in embedding_rows}
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = set(
        rows(jobs.nearest_embeddings(spark, sample), "query_id", "vec_id", "score")
    )
    assert (
        np.mean(
            [
                (query_id, neighbour_id, score) in actual
                for query_id, _, neighbour_id, score in expected
            ]
        )
        >= 0.9
    )


def test_classifier_accuracy_on_held_out_labels(spark, sample, texts, quality):
    predictions = dict(
        rows(
            jobs.quality_scores(spark, sample).filter("held_out"), "doc_id", "predicted"
        )
    )
    assert predictions.keys() == {
        doc_id for doc_id in texts if assign_fold(doc_id, 4) == 2
    }
    assert (
        np.mean(
            [
                predictions[doc_id] == quality[doc_id]
                for doc_id in predictions.keys() & quality.keys()
            ]
        )
        >= 0.95
    )


def test_token_files_contain_every_document(spark, sample, token_ids):
    stored_ids = [[*ids, 2] for ids in token_ids.values()]
    offsets = accumulate(map(len, stored_ids), initial=0)
    expected = zip(
        token_ids, offsets, map(len, stored_ids), map(crc32, map(packed, stored_ids))
    )
    assert rows(jobs.token_file_index(spark, sample)) == list(expected)


def test_removes_duplicate_lines(spark, sample, texts):
    deduped_texts = dict(rows(jobs.deduplicated_lines(spark, sample), "doc_id", "text"))
    output_lines, input_lines = (
        list(filter(None, "\n".join(corpus.values()).split("\n")))
        for corpus in (deduped_texts, texts)
    )
    assert deduped_texts.keys() == texts.keys()
    assert (
        0.9 * len(set(input_lines))
        < len(set(output_lines))
        == len(output_lines)
        < len(set(input_lines))
    )


def test_byte_pair_encoding_round_trips(spark, sample, texts, token_ids):
    assert rows(jobs.byte_pair_round_trip(spark, sample)) == [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    ]
