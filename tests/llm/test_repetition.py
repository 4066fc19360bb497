from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bassin.llm.repetition import (
    RepetitionLimits,
    suffix_array,
    with_repetition_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_placeholder_columns,
    split_words,
)
from tests.support import get_final_plan, rows


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffixes, lcp = suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp[1:].tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffixes)
    ]


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(rng.choices(["a", "bb", "é"], k=size)) for size in range(60)
    ]
    for row in with_repetition_metrics(documents(spark, texts)).collect():
        words, lines = split_words(row.text), [
            line for line in (row.text or "").split("\n") if split_words(line)
        ]
        covered, n_repeated = find_repeated_ngram_positions(words, 4), len(
            find_repeated_ngram_positions(words, 5)
        )
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in row.text or "")
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len(set(lines)),
            n_repeated,
        )
        assert row.base_failed == (
            len(words) < 10 or 100 * n_repeated > 20 * len(words)
        )
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            covered
        )
        assert row.covered_fraction == sum(len(words[pos]) for pos in covered) / max(
            row.word_chars, 1
        )
        assert not find_repeated_ngram_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or find_repeated_ngram_positions(
            words, row.longest_repeat
        )
        assert not (row.base_failed and row.kept)


def test_each_limit_rejects_documents_that_pass_base_rule(spark):
    passage = generate_text("passage", 201)
    one_long_repeat = f"{passage} {generate_text(1, 2000)} {passage}"
    many_short_repeats = " ".join(f"buy these fine watches {i}" for i in range(20))
    docs = documents(
        spark, [generate_text(0, 300), one_long_repeat, many_short_repeats]
    )
    assert rows(with_repetition_metrics(docs), "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
        (2, False, False),
    ]
    lenient_limits = RepetitionLimits(covered_fraction=1, longest_repeat=210)
    assert rows(with_repetition_metrics(docs, lenient_limits), "kept") == [(True,)] * 3


def test_overwrites_metric_columns_and_preserves_other_columns(spark):
    docs = with_placeholder_columns(
        documents(spark, ["a b", "a b"], [None, None]), "KEPT n_words measures"
    )
    actual = rows(
        with_repetition_metrics(docs), "n_words", "kept", "measures", "odd.name"
    )
    assert actual == [(2, False, "mine", "mine")] * 2
    assert with_repetition_metrics(documents(spark, [])).isEmpty()


def test_filter_on_kept_evaluates_udf_once_without_shuffle(spark):
    docs = spark.range(3).selectExpr("repeat('a ', id) AS text")
    plan = get_final_plan(with_repetition_metrics(docs).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_zero_minimum_repeat_length():
    with pytest.raises(ValueError, match="at least one word"):
        RepetitionLimits(shortest_repeat=0)
