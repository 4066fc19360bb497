from collections import Counter, defaultdict
from math import exp, log, log2, log10
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bassin.llm import context_counts, context_mixing
from bassin.llm.context_mixing import ContextMixer, MixingSettings
from bassin.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_placeholder_columns,
    split_words,
)
from tests.support import rows


def iter_bit_contexts(text: str, orders: tuple[int, ...]):
    """Yield (bit, position within the byte, gate, per-predictor contexts) for each bit of the text."""
    data = b"\xff" * 8 + ascii_lower(text).encode() + b"\xff"
    for byte_pos in range(8, len(data)):
        word_prefix_len = next(
            (
                offset
                for offset in range(7)
                if not 0x20 < data[byte_pos - 1 - offset] < 0xFF
            ),
            7,
        )
        for bit_pos in range(8):
            bit_prefix = bit_pos, data[byte_pos] >> 8 - bit_pos
            contexts = [
                (predictor_idx, data[byte_pos - order : byte_pos], bit_prefix)
                for predictor_idx, order in enumerate((*orders, word_prefix_len + 1))
            ]
            yield data[byte_pos] >> 7 - bit_pos & 1, bit_pos, (0, 1, 1, 2, 2, 2, 3, 3)[
                word_prefix_len
            ], contexts


def reference_code_length(
    train_texts: list[str], text: str, config: MixingSettings
) -> float:
    """Compute the code length in bits using a reference model with exact contexts. A stride of 1 updates after every bit."""
    train_steps = (
        step
        for train_text in train_texts
        for step in iter_bit_contexts(train_text, config.orders)
    )
    counts = Counter(
        (context, bit) for bit, _, _, contexts in train_steps for context in contexts
    )
    weights = defaultdict(
        lambda: np.full(config.n_predictors, 1.1 / config.n_predictors)
    )
    corrections = defaultdict(float)
    code_length = 0.0
    pending_updates = []
    stride = config.update_every
    for n_bits, (bit, bit_pos, gate, contexts) in enumerate(
        iter_bit_contexts(text, config.orders), 1
    ):
        log_odds = [
            log((counts[context, 1] + 0.5) / (counts[context, 0] + 0.5))
            for context in contexts
        ]
        inputs = np.rint(np.array(log_odds) * 14) / 14
        mixed_logit = float(np.clip(weights[bit_pos, gate] @ inputs, -12, 12))
        refined_prob = 1 / (
            1 + exp(-mixed_logit - corrections[bit_pos, round(mixed_logit)])
        )
        code_length -= log2(refined_prob if bit else 1 - refined_prob)
        pending_updates.append(
            (
                weights,
                (bit_pos, gate),
                config.mixer_rate * (bit - 1 / (1 + exp(-mixed_logit))) * inputs,
            )
        )
        pending_updates.append(
            (
                corrections,
                (bit_pos, round(mixed_logit)),
                config.refinement_rate * (bit - refined_prob),
            )
        )
        if (
            stride == 1
            or n_bits % (8 * stride) == 0
            or (8 <= n_bits < 8 * stride and n_bits.bit_count() == 1)
        ):
            for table, key, delta in pending_updates:
                table[key] += delta
            pending_updates = []
    return code_length


def test_mixer_matches_bitwise_reference(spark):
    # This table size avoids hash collisions between the contexts in these texts.
    config = MixingSettings(table_bits=19, update_every=1)
    train_texts = ["The cat sat on the mat.", "the hat", "the hat"]
    texts = ["", "the cat", "That hat, é!"]
    mixer = ContextMixer.fit(documents(spark, train_texts), config)
    for text, bits, score in rows(
        mixer.score(documents(spark, texts)), "text", "bits", "score"
    ):
        assert bits == pytest.approx(
            reference_code_length(train_texts, text, config), rel=1e-4
        )
        assert score == pytest.approx(-bits * log10(2))


@pytest.mark.parametrize("table_bits", [8, 16])
def test_context_counts_are_exact_regardless_of_broadcast_size(
    spark, settings, table_bits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    config = MixingSettings(table_bits=table_bits, update_every=1)
    train_texts = ["\0" * 9, *(generate_text(seed, 100) for seed in range(8))]
    texts = [
        "",
        "\0" * 5,
        train_texts[1][:80],
        generate_text("held out", 20),
        "zq#xj 0917 ÿ",
    ]
    mixer = ContextMixer.fit(documents(spark, train_texts).repartition(3), config)
    bits_by_text = dict(
        rows(mixer.score(documents(spark, texts).coalesce(1)), "text", "bits")
    )
    assert bits_by_text == pytest.approx(
        {text: reference_code_length(train_texts, text, config) for text in texts},
        rel=1e-4,
    )


@pytest.mark.parametrize("orders", [(), (7, 8, 1)])
def test_custom_context_orders_match_bitwise_reference(spark, orders):
    config = MixingSettings(orders=orders, table_bits=8)
    train_texts = ["\0" * 9, "", *(generate_text(seed, 60) for seed in range(4))]
    texts = ["", "\0" * 5, train_texts[2], generate_text("held out", 40)]
    mixer = ContextMixer.fit(documents(spark, train_texts), config)
    bits_by_text = dict(
        rows(mixer.score(documents(spark, texts).coalesce(1)), "text", "bits")
    )
    assert bits_by_text == pytest.approx(
        {text: reference_code_length(train_texts, text, config) for text in texts},
        rel=1e-4,
    )


def test_counts_are_exact_with_ngram_hash_collisions_and_chunked_texts(monkeypatch):
    config = MixingSettings()
    texts = [
        "",
        "\0" * 9,
        "Antidisestablishment é",
        *(generate_text(seed % 3, 60) for seed in range(4)),
    ]
    baseline = [
        dict(zip(*event_counts))
        for event_counts in context_mixing._TextSliceEvents(
            config, pa.array(texts)
        ).tallies()
    ]
    monkeypatch.setattr(context_mixing, "_GRAM_SLOT_BITS", 4)
    monkeypatch.setattr(context_mixing, "PIECE_SIZE", 5)
    monkeypatch.setattr(context_counts, "PIECE_SIZE", 5)
    assert [
        dict(zip(*event_counts))
        for event_counts in context_mixing._TextSliceEvents(
            config, pa.array(texts)
        ).tallies()
    ] == baseline
    bit_contexts = [
        step for text in texts for step in iter_bit_contexts(text, config.orders)
    ]
    for predictor_idx, counts in enumerate(baseline):
        expected = Counter(
            (contexts[predictor_idx], bit)
            for bit, bit_pos, _, contexts in bit_contexts
            if bit_pos == 7
        )
        assert sorted(counts.values()) == sorted(expected.values())


def test_deduplicates_lookups_for_repeated_contexts(spark, monkeypatch):
    lookup_counts = []
    original_slots = context_counts._slots

    def slots_spy(events, n_slots):
        lookup_counts.append(len(events))
        return original_slots(events, n_slots)

    def with_flag_column(batches, name, value):
        return [
            batch.append_column(name, pa.array([value] * len(batch)))
            for batch in batches
        ]

    def map_texts_locally(docs, events_factory, score_fn, schema):
        batches = docs.toArrow().to_batches()
        broadcast_stub = SimpleNamespace(value=np.zeros((256, 2), np.uint64))
        responses = context_counts._resolve_lookup_requests(
            with_flag_column(
                context_counts._build_lookup_requests(
                    events_factory, broadcast_stub, 4, batches
                ),
                "asks",
                True,
            )
        )
        combined_batches = with_flag_column(
            responses, "is_text", False
        ) + with_flag_column(batches, "is_text", True)
        scores = context_counts._with_log_odds(
            events_factory, broadcast_stub, score_fn, combined_batches
        )
        return spark.createDataFrame(pa.Table.from_batches(scores))

    monkeypatch.setattr(context_counts, "_slots", slots_spy)
    untrained = ContextMixer(
        SimpleNamespace(map_texts=map_texts_locally), MixingSettings(refinement_rate=0)
    )
    result = untrained.score(documents(spark, [generate_text("long", 80_000)])).first()
    assert result.bits == pytest.approx(8 * result.n_bytes)
    assert sum(lookup_counts) < 3 * result.n_bytes


@pytest.fixture(scope="module")
def mixer(spark) -> ContextMixer:
    return ContextMixer.fit(
        documents(spark, [None, "", *(generate_text(seed, 400) for seed in range(50))])
    )


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, mixer):
    text = generate_text("held out", 400)
    shuffled = "".join(Random(0).sample(text, len(text)))
    (_, original_bpb), (_, shuffled_bpb) = rows(
        mixer.score(documents(spark, [text, shuffled])), "doc_id", "bits_per_byte"
    )
    assert original_bpb < 2.2 and shuffled_bpb > 2 * original_bpb


def test_online_learning_reduces_code_length(spark, mixer):
    frozen = ContextMixer(
        mixer.evidence, MixingSettings(mixer_rate=0, refinement_rate=0)
    )
    docs = documents(spark, ["la la so " * 1000])
    assert mixer.score(docs).first().bits < 0.8 * frozen.score(docs).first().bits


@pytest.mark.parametrize("still", ["mixer_rate", "refinement_rate"])
def test_weights_and_refinement_map_each_adapt_within_first_block(spark, mixer, still):
    frozen = ContextMixer(
        mixer.evidence, MixingSettings(mixer_rate=0, refinement_rate=0)
    )
    adaptive = ContextMixer(mixer.evidence, MixingSettings(**{still: 0}))
    docs = documents(spark, ["la la so " * 13])
    assert adaptive.score(docs).first().bits < 0.999 * frozen.score(docs).first().bits


def test_default_stride_matches_reference_with_batched_updates(spark):
    train_texts = [generate_text(seed, 60) for seed in range(8)]
    texts = [generate_text("short", 9), generate_text("long", 400)]
    mixer = ContextMixer.fit(documents(spark, train_texts))
    bits_by_text = dict(rows(mixer.score(documents(spark, texts)), "text", "bits"))
    assert bits_by_text == pytest.approx(
        {
            text: reference_code_length(train_texts, text, mixer.settings)
            for text in texts
        },
        rel=1e-4,
    )


def test_score_is_independent_of_other_rows_and_partitioning(spark, mixer):
    docs = with_placeholder_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score bits measures"
    )
    scores = {
        doc_id: score for doc_id, score in rows(mixer.score(docs), "doc_id", "score")
    }
    assert scores == pytest.approx(
        dict(rows(mixer.score(docs.repartition(7)), "doc_id", "score")), rel=1e-6
    )
    assert all(
        scores[i] == pytest.approx(scores[i + len(EDGE_CASE_TEXTS)])
        for i in range(len(EDGE_CASE_TEXTS))
    )
    assert scores[0] == scores[1] and all(
        -np.inf < score < 0 for score in scores.values()
    )


def test_untrained_model_is_uniform_until_refinement_map_adapts(spark):
    empty_df = documents(spark, [])
    untrained = ContextMixer.fit(empty_df)
    unrefined = ContextMixer(untrained.evidence, MixingSettings(refinement_rate=0))
    assert unrefined.score(documents(spark, ["abc"])).first().bits == pytest.approx(32)
    bits_by_text = dict(
        rows(untrained.score(documents(spark, ["", "abc"])), "text", "bits")
    )
    assert bits_by_text == pytest.approx(
        {"": 8, "abc": reference_code_length([], "abc", untrained.settings)}
    )
    assert untrained.score(empty_df).isEmpty()
    assert UnigramModel.fit(empty_df, lit(True)).score(empty_df).isEmpty()


@pytest.mark.parametrize("broadcast_tokens", [0, 20])
def test_unigram_scores_match_brute_force_regardless_of_broadcast_size(
    spark, broadcast_tokens
):
    texts = [*EDGE_CASE_TEXTS, "one more", "one more", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    tokens = [[*split_words(ascii_lower(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in zip(ids, tokens)
        if doc_id and doc_id % 2
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs = with_placeholder_columns(
        documents(spark, texts, ids), "row scores rest token count n_known"
    )
    model = UnigramModel.fit(docs, col("doc_id") % 2 == 1)
    scored_rows = model.score(docs, broadcast_tokens=broadcast_tokens).collect()
    assert (model.n_tokens, len(scored_rows)) == (counts.total(), len(texts))
    for row in scored_rows:
        doc_tokens = tokens[ids.index(row.doc_id)]
        assert (row.n_tokens, row.n_known, row.row) == (
            len(doc_tokens),
            sum(counts[token] > 0 for token in doc_tokens),
            "mine",
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens)
        )
