"""Document tokenization. Token ids are stored as a binary value of little-endian uint32s, which Spark
can slice, measure and hash natively and which `numpy.frombuffer` reads without copying.

Byte-level tokenizers never merge across matches of their pre-tokenization regex, and most matches
recur often. Texts are therefore split at guaranteed match boundaries, and each task caches the
encoded segments to avoid tokenizing them again.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer, models, pre_tokenizers

from bassin.llm.batches import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    text_or_empty,
    with_measures,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Size limit of the per-task segment cache, and the amount of text looked up in it at a time.
_MEMO_BYTES = 32 << 20
MEMO_CHUNK_BYTES = 4 << 20

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES | 0x20, range(ord("a"), ord("z") + 1))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_token_ids(ids: str) -> Column:
    return (length(ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None, text: str = "text"
) -> DataFrame:
    """Add or replace `ids` by tokenizing each full text with a `TextEncoder`. Null text is treated as empty."""
    encode = TextEncoder(docs.sparkSession, tokenizer_path, end_id)
    return with_measures(
        docs,
        "ids binary",
        lambda texts: [encode(texts)],
        text_or_empty(text),
        chunk_bytes=MEMO_CHUNK_BYTES,
    )


class TextEncoder:
    """Encodes texts on the executors using a `tokenizers` file, appending `end_id` if given.

    No other special tokens are added, and any that appear literally in a text are encoded as plain text.
    The file is read on the driver, broadcast to the executors and loaded lazily on first use in each task.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int | None):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._end_id = end_id
        self._encode = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._encode = self._encode or _load_encoder(self._definition.value)
        ids, offsets = self._encode(texts)
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_binary_array(ids, offsets)


class CachedSegmentEncoder:
    """Encodes texts segment by segment, passing only cache misses to `encode`."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._segments = self._results = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of each text's segments as a ragged array."""
        if self._segments.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._segments = self._results = pa.array([], pa.large_binary())
        data, offsets = to_ragged_bytes(texts)
        boundaries = np.flatnonzero(_is_segment_boundary(data, offsets))
        # Dictionary encoding preserves first-seen order, so cached segments keep their indices and new ones follow.
        dict_array = pa.concat_arrays(
            [self._segments, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        n_cached, self._segments = len(self._segments), dict_array.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._encode(dict_array.dictionary[n_cached:])]
        )
        ids, id_offsets = to_ragged_bytes(
            self._results.take(dict_array.indices[n_cached:])
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )


def _is_segment_boundary(data: np.ndarray, text_starts: Sequence[int]) -> np.ndarray:
    """Return a mask of positions that always start a match of the byte-level regex: a text start, a space
    followed by non-whitespace, or an ASCII non-letter that follows an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = _IS_LETTER[data]
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & _IS_NON_SPACE_START[data[1:]]
    is_boundary[text_starts] = True
    return is_boundary


def _load_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    # Disable tokenizer parallelism, since Spark allocates one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))

    if not _uses_only_regex_split(tokenizer):
        return lambda texts: encode(texts.to_pylist())

    # Byte-level token strings have one character per byte.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_segments(segments: pa.Array) -> pa.Array:
        """Encode segments, concatenating them where the tokenizer splits anyway, as fewer, longer inputs are faster."""
        data, offsets = to_ragged_bytes(segments)
        needs_split = ~_is_segment_boundary(data, [])[offsets]
        needs_split[::256] = True
        ids, _ = encode(
            to_binary_array(data, offsets[needs_split])
            .cast(pa.large_string())
            .to_pylist()
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
        )

    return CachedSegmentEncoder(encode_segments)


def _uses_only_regex_split(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )
