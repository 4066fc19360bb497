from base64 import b64decode
from functools import cache
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from bassin.llm.byte_pairs import BytePairCodec
from bassin.llm.prefix_bpe import SPLIT_PATTERN, PrefixEncoder
from bassin.llm.tokenizing import resolve_tokenizer_path
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    packed,
    generate_text,
    unpacked,
    with_placeholder_columns,
)
from tests.llm.test_tokenizing import generate_random_texts
from tests.support import rows

RANKS_FILE = "byte_bpe_50k.tiktoken"


@cache
def library(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = Random(0)
    codec = BytePairCodec(spark, resolve_tokenizer_path(name))
    unspaced_texts = [
        library(name).decode(rng.choices(range(50_000), k=9)).replace(" ", "")
        for _ in range(1000)
    ]
    runs = [
        unit * count
        for unit in ("a", "=", "0", " ", "\n", "ab", "é")
        for count in range(1, 70)
    ]
    docs = with_placeholder_columns(
        documents(
            spark,
            EDGE_CASE_TEXTS * 2 + generate_random_texts(1000) + unspaced_texts + runs,
        ),
        "ids decoded",
    )
    for text, ids, decoded in rows(
        codec.decode(codec.encode(docs)), "text", "ids", "decoded"
    ):
        assert unpacked(ids) == library(name).encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark, codec):
    # The apostrophe is grouped with the preceding character unless that is a letter, a digit or whitespace.
    characters = [
        chr(code_point)
        for code_point in range(0x80, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = " ".join(f"{character}'s" for character in characters)
    assert unpacked(codec.encode(documents(spark, [text])).first().ids) == library(
        RANKS_FILE
    ).encode_ordinary(text)


def test_incremental_edit_matches_full_reencoding(spark, codec):
    rng = Random(0)
    texts = generate_random_texts(3000)
    edits = [
        (
            text,
            text,
            *sorted(rng.choices(range(len(text) + 1), k=2)),
            rng.choice(texts)[: rng.randrange(4)],
        )
        for text in texts
    ]
    docs = create_small_dataframe(
        spark, edits, "text string, before string, start int, stop int, new string"
    )
    edited_df = codec.edit(
        codec.encode_editable(docs), col("start"), col("stop"), col("new")
    )
    reencoded_df = codec.encode_editable(
        edited_df.withColumnsRenamed(
            {"ids": "edited_ids", "prefix_table": "edited_table"}
        )
    )
    for row in reencoded_df.collect():
        assert row.text == row.before[: row.start] + row.new + row.before[row.stop :]
        assert unpacked(row.edited_ids) == library(RANKS_FILE).encode_ordinary(row.text)
        assert row.edited_table == row.prefix_table


def test_appends_and_edits_encode_only_bytes_near_the_change(spark, codec):
    encoded_df = codec.encode_editable(
        documents(spark, [generate_text(0, 5000), "z" * 5000])
    )
    appended_df = codec.append(encoded_df, lit("ing on"))
    assert rows(appended_df, "n_encoded") == [(6,), (6,)]
    assert all(
        unpacked(ids) == library(RANKS_FILE).encode_ordinary(text)
        for text, ids in rows(appended_df, "text", "ids")
    )
    assert (
        codec.edit(encoded_df.filter("doc_id = 0"), lit(900), lit(903), lit("x"))
        .first()
        .n_encoded
        < 20
    )


def test_edit_handles_nulls_and_invalid_ranges(spark, codec):
    edits = [
        (0, None, None, None, "new"),
        (1, "abc", -4, 99, None),
        (2, "abc", 2, 1, "-"),
        (3, "abc", 1, None, "-"),
    ]
    docs = create_small_dataframe(
        spark, edits, "doc_id int, text string, start int, stop int, new string"
    )
    null_prefix_df = docs.withColumn("prefix_table", lit(None).cast("binary"))
    edited_rows = rows(
        codec.edit(null_prefix_df, col("start"), col("stop"), col("new")),
        "doc_id",
        "text",
        "ids",
    )
    assert [text for _, text, _ in edited_rows] == ["new", "", "ab-c", "a-bc"]
    assert all(
        unpacked(ids) == library(RANKS_FILE).encode_ordinary(text)
        for _, text, ids in edited_rows
    )


def test_unknown_ids_decode_to_null_without_affecting_other_rows(spark, codec):
    encoded_rows = enumerate(
        [packed([64]), b"", packed([10**6, 64]), None, b"\x01", packed([65])]
    )
    decoded_df = codec.decode(
        create_small_dataframe(spark, encoded_rows, "doc_id int, ids binary")
    )
    assert [value for _, value in rows(decoded_df, "doc_id", "decoded")] == [
        b"a",
        b"",
        None,
        b"",
        None,
        b"b",
    ]
    assert codec.decode(codec.encode(documents(spark, []))).isEmpty()


def test_rejects_vocabulary_not_derivable_from_merges():
    with pytest.raises(ValueError, match="no merge"):
        PrefixEncoder([*(bytes([byte]) for byte in range(256)), b"abc"])
