"""Tests for the corpus pipeline. The low-quality and duplicate documents are synthetic."""

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from bassin.llm import jobs
from bassin.llm.steps import checkpoint_to_storage
from bassin.llm.tokenizing import resolve_tokenizer_path
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    unpacked,
    with_placeholder_columns,
)
from tests.llm.test_classifier import TEXTS, TRUTH
from tests.support import rows

CLEAN = generate_text("clean", 90)
OTHER = generate_text("other", 80)
FOOTER = generate_text("footer", 8)
LONG = generate_text("long text", 1500)


def rewrap_text(text: str, words_per_line: int) -> str:
    words = text.split(" ")
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(
        spark, enumerate(TRUTH), "doc_id bigint, quality int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_documents(spark, tables):
    texts = {
        None: generate_text("no id", 70),
        1: f"{CLEAN}\n{FOOTER}",
        2: f"{OTHER}\n{FOOTER}",
        3: LONG,
        4: None,
        5: "again and " * 40,
        6: generate_text("table", 60).replace(" ", " | "),
        7: OTHER,
        8: rewrap_text(CLEAN, 10),
    }
    docs = documents(spark, [*texts.values(), texts[1]], [*texts, 1])
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    docs = with_placeholder_columns(docs, "kept score n_removed document ids")
    schema, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, tables))
        assert docs.dtypes == schema
        remaining_ids.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert remaining_ids == [
        [None, 1, 1, 2, 3, 6, 7, 8],
        [None, 1, 1, 2, 3, 7, 8],
        [None, 1, 1, 2, 3, 8],
        [None, 1, 2, 3],
    ]
    assert rows(docs.filter("doc_id = 2"), "text", "n_chars", "kept", "score") == [
        (OTHER, len(OTHER), "mine", "mine")
    ]

    pieces = rows(
        corpus_pipeline.pack_sequences(spark, docs, tables).filter("doc_id = 3"),
        "piece",
        "ids",
    )
    *token_ids, end_id = (token for _, content in pieces for token in unpacked(content))
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER)).decode(token_ids),
        end_id,
    ) == (LONG, 0)
    assert len(pieces) == len(token_ids) // 2048 + 1 > 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    result_df = stage(spark, documents(spark, [*EDGE_CASE_TEXTS, CLEAN]), tables)
    assert (len(EDGE_CASE_TEXTS),) in rows(result_df, "doc_id")
    assert stage(spark, documents(spark, []), tables).isEmpty()


def test_end_to_end_run_packs_high_quality_documents(spark, tables):
    expected = [(doc_id,) for doc_id, label in enumerate(TRUTH) if label]
    assert rows(corpus_pipeline.run(spark, tables), "doc_id") == expected
