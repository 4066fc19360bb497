from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bassin.llm.line_dedup import CharacterMinHash, without_duplicate_lines
from bassin.llm.similarity_classes import TilingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    brute_force_components,
    generate_text,
    build_shingles,
    with_placeholder_columns,
    replace_random_words,
)
from tests.support import rows


def shingles(line: str) -> set:
    return build_shingles(ascii_lower(line).strip(" \t\n\x0b\x0c\r"), 8)


def test_minhash_signatures_approximate_jaccard_similarity():
    minhash = CharacterMinHash()
    line = generate_text(0, 60)
    for n_changes in (0, 3, 15, 60):
        variant = replace_random_words(line, n_changes, 0)
        line_signature, variant_signature = minhash.signatures(
            *minhash.shingles(pa.array([line, variant])), 4000
        )
        jaccard = len(shingles(line) & shingles(variant)) / len(
            shingles(line) | shingles(variant)
        )
        assert np.mean(line_signature == variant_signature) == pytest.approx(
            jaccard, abs=0.025
        )


def test_keeps_first_line_per_component_matching_brute_force(spark):
    rng = Random(0)
    variants = [
        replace_random_words(generate_text(seed % 3, 30), seed % 4, seed)
        for seed in range(200)
    ]
    line_pool = [
        *variants,
        *(generate_text(seed, 12) for seed in range(10, 60)),
        *["All rights reserved."] * 80,
    ]
    line_pool += ["", " ", "ok", "OK\r"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(70)),
    ]
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        if text is not None
        for line in text.split("\n")
    ]
    component_labels = brute_force_components(
        [line for _, line in lines], shingles, "0.8"
    )

    def build_expected_row(doc_id: int) -> tuple:
        line_indices = [
            index
            for index, (line_doc_id, _) in enumerate(lines)
            if line_doc_id == doc_id
        ]
        retained_lines = [
            lines[index][1]
            for index in line_indices
            if component_labels[index] == index
        ]
        return (
            doc_id,
            "\n".join(retained_lines) if line_indices else None,
            len(line_indices),
            len(line_indices) - len(retained_lines),
        )

    result_df = without_duplicate_lines(
        documents(spark, texts), tiling=TilingConfig(bytes=2000)
    )
    assert rows(result_df) == list(map(build_expected_row, range(len(texts))))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    docs = documents(
        spark,
        ["footer\nmine", "footer\nours", "footer\nours", "footer"],
        [None, 3, 3, 4],
    )
    result_df = without_duplicate_lines(
        with_placeholder_columns(docs, "document removed lines line n_removed _key")
    )
    assert rows(result_df, "doc_id", "text", "n_removed", "lines", "_key") == [
        (None, "mine", 1, "mine", "mine"),
        *[(3, "footer\nours", 0, "mine", "mine")] * 2,
        (4, "", 1, "mine", "mine"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert without_duplicate_lines(documents(spark, [])).isEmpty()
