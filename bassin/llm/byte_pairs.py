"""Encode, edit and decode a corpus with a byte-level BPE vocabulary, matching tiktoken exactly.

`ids` and `prefix_table` are binary columns of little-endian unsigned 32-bit integers. Every transform
is row-wise with no shuffle, so duplicate rows get identical results. Output columns are added to
the input, replacing any existing columns with the same name.
"""

from base64 import b64decode
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from bassin.llm.batches import (
    as_objects,
    to_binary_array,
    to_ragged_bytes,
    text_or_empty,
    with_measures,
)
from bassin.llm.prefix_bpe import PrefixEncoder
from bassin.llm.tokenizing import TOKEN_ID_DTYPE, MEMO_CHUNK_BYTES, CachedSegmentEncoder


class BytePairCodec:
    """BPE codec loaded from a rank file, where each line holds a Base64-encoded token and its rank."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        tokens = {int(rank): b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(
                f"the ranks of {ranks_path} do not run from 0 without a gap"
            )
        self._tokens = spark.sparkContext.broadcast(
            [tokens[rank] for rank in range(len(tokens))]
        )

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the token `ids` of each full text, without special tokens. Null or empty text yields no tokens."""
        return self._encoded(
            docs,
            "ids binary",
            lambda texts: [to_binary_array(*self._id_memo(texts))],
            text,
        )

    def encode_editable(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `ids` and the `prefix_table` (the last token of each byte prefix) required by `edit` and `append`."""

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [
                to_binary_array(*encoder(texts))
                for encoder in (self._id_memo, self._table_memo)
            ]

        return self._encoded(
            docs, "ids binary, prefix_table binary", encode_batch, text
        )

    def edit(
        self,
        encoded: DataFrame,
        start: Column,
        stop: Column,
        replacement: Column,
        text: str = "text",
    ) -> DataFrame:
        """Replace the code points in [`start`, `stop`) and update the text, `ids` and `prefix_table`.

        `n_encoded` reports the number of bytes re-encoded. Positions are clamped to the text bounds.
        A null `start` means the end of the text, a null or earlier `stop` inserts, and a null replacement deletes.
        The prefix table is rebuilt if it is null or its length does not match the text.
        """
        length = F.length(text_or_empty(text))
        start = greatest(least(start.cast("bigint"), length), lit(0))
        stop = least(greatest(stop.cast("bigint"), start), length)
        inputs = (
            text_or_empty(text),
            _binary_or_empty("prefix_table"),
            start,
            stop,
            coalesce(replacement, lit("")),
        )

        def edit_batch(*columns: pa.Array) -> list:
            return list(
                zip(*map(self._edited, *(column.to_pylist() for column in columns)))
            )

        schema = f"`{text}` string, ids binary, prefix_table binary, n_encoded bigint"
        return with_measures(encoded, schema, edit_batch, *inputs)

    def append(
        self, encoded: DataFrame, suffix: Column, text: str = "text"
    ) -> DataFrame:
        """Append `suffix` to each text, with the same result as a full re-encode. A null suffix appends nothing."""
        return self.edit(encoded, lit(None), lit(None), suffix, text)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids` into a binary `decoded` column: empty for null ids, and null if any id is unknown."""
        ids = _binary_or_empty("ids")
        aligned_ids = when(F.length(ids) % TOKEN_ID_DTYPE.itemsize == 0, ids).otherwise(
            lit(b"\xff" * TOKEN_ID_DTYPE.itemsize)
        )
        return with_measures(
            encoded,
            "decoded binary",
            lambda packed_ids: [self._decoded(packed_ids)],
            aligned_ids,
        )

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Run `encode` and `decode` in a single pass to avoid a second Python worker per task."""

        def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
            ids = to_binary_array(*self._id_memo(texts))
            return [ids, self._decoded(ids)]

        return self._encoded(docs, "ids binary, decoded binary", round_trip_batch, text)

    def _decoded(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_ragged_bytes(packed_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        is_unknown = ids >= len(self._spellings)
        token_bytes, token_offsets = to_ragged_bytes(
            self._spellings.take(np.where(is_unknown, 0, ids))
        )
        rows = np.arange(len(packed_ids))
        has_unknown_id = np.isin(
            rows, np.searchsorted(offsets, np.flatnonzero(is_unknown), "right") - 1
        )
        return to_binary_array(token_bytes, token_offsets[offsets]).take(
            pa.array(rows, mask=has_unknown_id)
        )

    def _encoded(
        self, docs: DataFrame, schema: str, batch_fn: Callable, text: str
    ) -> DataFrame:
        return with_measures(
            docs, schema, batch_fn, text_or_empty(text), chunk_bytes=MEMO_CHUNK_BYTES
        )

    def _edited(
        self, text: str, stored_table: bytes, start: int, stop: int, replacement: str
    ) -> tuple:
        edited = text[:start] + replacement + text[stop:]
        if len(stored_table) != TOKEN_ID_DTYPE.itemsize * len(text.encode()):
            text = ""
            stored_table = b""
            start = 0
            stop = 0
            replacement = edited
        table, n_encoded = self._encoder.edit(
            text, np.frombuffer(stored_table, TOKEN_ID_DTYPE), start, stop, replacement
        )
        return (
            edited,
            _pack_token_ids(self._encoder.ids(table.tolist())),
            table.tobytes(),
            n_encoded,
        )

    # The properties below are initialized lazily in each task, by the first slice that uses them.

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        return PrefixEncoder(self._tokens.value)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self._tokens.value, pa.large_binary())

    @cached_property
    def _id_memo(self) -> CachedSegmentEncoder:
        return _build_segment_cache(
            lambda segment: self._encoder.ids(self._encoder.table(segment))
        )

    @cached_property
    def _table_memo(self) -> CachedSegmentEncoder:
        return _build_segment_cache(self._encoder.table)


def _build_segment_cache(encode: Callable[[str], list[int]]) -> CachedSegmentEncoder:
    def encode_segments(segments: pa.Array) -> pa.Array:
        return pa.array(
            [
                _pack_token_ids(encode(segment.decode()))
                for segment in as_objects(segments)
            ],
            pa.large_binary(),
        )

    return CachedSegmentEncoder(encode_segments)


def _binary_or_empty(column: str) -> Column:
    return coalesce(col(column), lit(b""))


def _pack_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
