from random import Random

import pytest
from tokenizers import Tokenizer

from bassin.llm import tokenizing
from bassin.llm.tokenizing import resolve_tokenizer_path, with_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpacked,
    with_placeholder_columns,
)
from tests.support import rows

FRAGMENTS = [*"ab Z7'.é\n\t  　\x85\x1c€😀", " ", " ", "'s", "'ll", "the"]


def generate_random_texts(count: int) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_library_encoding_of_full_text(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    docs = with_placeholder_columns(
        documents(spark, EDGE_CASE_TEXTS + generate_random_texts(3000)), "ids"
    )
    for text, ids in rows(
        with_token_ids(docs, resolve_tokenizer_path(name), end_id=2), "text", "ids"
    ):
        assert unpacked(ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_segment_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    docs = documents(spark, generate_random_texts(300))
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    expected = rows(with_token_ids(docs, tokenizer_path))
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "MEMO_CHUNK_BYTES", 200)
    assert rows(with_token_ids(docs, tokenizer_path)) == expected
