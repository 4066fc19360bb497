"""Tests for token files. Shard corruption is simulated."""

import io
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from bassin.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from bassin.llm.token_files import ShardFormat, TokenizedCorpus
from bassin.llm.tokenizing import resolve_tokenizer_path
from bassin.operators.frames import create_small_dataframe
from bassin.storage.folder import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    packed,
    generate_text,
    unpacked,
    with_placeholder_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


def build_shard(*frames: list[int]) -> bytearray:
    writer = ShardWriter(id_bytes=4, level=3)
    for doc_id, token_ids in enumerate(frames):
        writer.add(doc_id, packed(token_ids))
    return writer.finish()


def test_round_trip_orders_by_doc_id_and_shards_are_standard_zstd(
    spark, settings, tmp_path, vocabulary
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 50) for seed in range(60)),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 2**62, 2**62]
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    corpus = TokenizedCorpus(spark, str(tmp_path))
    docs = documents(spark, texts[::-1], doc_ids[::-1])
    corpus.write(
        with_placeholder_columns(docs, "ids origin start"),
        vocabulary,
        2,
        ShardFormat(2, shard_bytes=500),
    )

    actual = [
        (*metadata, unpacked(token_bytes))
        for *metadata, token_bytes in rows(
            corpus.read(), "start", "doc_id", "n_tokens", "ids"
        )
    ]
    assert actual == list(
        zip(
            accumulate(map(len, expected), initial=0),
            doc_ids,
            map(len, expected),
            expected,
        )
    )
    shards = sorted(tmp_path.glob("shards/*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(map(Path.read_bytes, shards)), read_across_frames=True
    )
    assert len(shards) > 8 and np.frombuffer(stream.read(), "<u2").tolist() == sum(
        expected, []
    )


def test_decompresses_only_requested_documents(spark, tmp_path, vocabulary):
    corpus = TokenizedCorpus(spark, str(tmp_path))
    corpus.write(
        documents(spark, [generate_text(seed, 50) for seed in range(4)]), vocabulary
    )
    all_rows = rows(corpus.read())
    first_shard = min(tmp_path.glob("shards/*.zst"))
    content = bytearray(first_shard.read_bytes())
    content[40] ^= 1
    first_shard.write_bytes(content)
    assert rows(
        corpus.read(
            create_small_dataframe(
                spark, [[3], [1], [1], [None], [77]], "doc_id bigint"
            )
        )
    ) == [all_rows[1], all_rows[3]]
    with pytest.raises(Exception, match="frame 0"):
        corpus.read().collect()


def test_write_is_idempotent_on_task_retry(spark, tmp_path, vocabulary, monkeypatch):
    original_write = Folder.write
    failure_marker = tmp_path / "lost"

    def write_then_fail_once(folder: Folder, path: str, content: bytes) -> None:
        original_write(folder, path, content)
        if not failure_marker.exists():
            failure_marker.touch()
            raise OSError("lost for the test")

    monkeypatch.setattr(Folder, "write", write_then_fail_once)
    corpus = TokenizedCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, ["a", "b c"]), vocabulary)
    assert failure_marker.exists() and rows(
        corpus.read(), "doc_id", "start", "n_tokens"
    ) == [(0, 0, 1), (1, 1, 2)]


def test_empty_input_overwrites_existing_corpus(spark, tmp_path, vocabulary):
    corpus = TokenizedCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, ["earlier"]), vocabulary)
    corpus.write(documents(spark, []), vocabulary)
    assert corpus.read().isEmpty()


def test_checksum_detects_corruption_missed_by_zstd():
    content = build_shard([0x11223344], [])
    content[content.index(0x44)] ^= 1
    reader = ShardReader(io.BytesIO(content))
    assert reader.ids(1) == b""
    with pytest.raises(CorruptShardError, match="checksum"):
        reader.ids(0)


@pytest.mark.parametrize("kept", [3, -1])
def test_rejects_truncated_shard(kept):
    with pytest.raises(CorruptShardError):
        ShardReader(io.BytesIO(build_shard([1, 2, 3])[:kept]))


def test_raises_on_token_id_overflow():
    with pytest.raises(ValueError, match="does not fit"):
        ShardWriter(id_bytes=2, level=3).add(0, packed([65_536]))
