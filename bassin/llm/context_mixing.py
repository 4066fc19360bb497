"""Language model scoring with online logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. Several hashed contexts each look up the log-odds of the next bit from
counts over the full training corpus. A gated mixer computes their weighted sum, selecting weights by
the bit's position in its byte and the byte's position in its word, and an adaptive map refines the result.
The weights and map are updated online, using only bytes that have already been scored. Both are
reset for each text, so a score depends only on the text and the corpus counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import compress, pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bassin.llm.batches import (
    to_ragged_bytes,
    generate_odd_multipliers,
    sizes_to_offsets,
    run_start_mask,
    text_or_empty,
)
from bassin.llm.context_counts import (
    PIECE_SIZE,
    LOG_ODDS_STEP,
    ContextCounts,
    EventCounts,
    split_into_cache_blocks,
)
from bassin.llm.steps import numbered, checkpoint_to_storage
from bassin.operators.frames import unique_column_name
from bassin.operators.joins import lookup_join

_MEASURE_SCHEMA = {
    "n_bytes": "bigint",
    "bits": "double",
    "bits_per_byte": "double",
    "score": "double",
}

# This byte never occurs in UTF-8. It is predicted at the end of each text and pads the initial history.
_END_MARKER = 0xFF
_HISTORY_BYTES = 8
_HASH_MULTIPLIERS = generate_odd_multipliers(_HISTORY_BYTES + 1)

# Mixer gate for a byte, indexed by the number of preceding bytes in its word.
_GATE_BY_DEPTH = np.array([0, 1, 1, 2, 2, 2, 3, 3], np.uint8)
_NUM_GATES = 4

# Lookup table from byte value to its bits, encoded as -1 and 1.
_BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)

# Mixed log-odds are clipped to this magnitude.
_LOG_ODDS_LIMIT = 12

# Number of texts scored together. Fewer lanes add call overhead; more add CPU cache pressure.
_NUM_LANES = 48

# Number of update steps whose log-odds are gathered in one batch.
_STEPS_PER_BLOCK_BATCH = 12

# Log2 of the hash table size used to deduplicate n-grams within a slice. Does not affect results.
_GRAM_SLOT_BITS = 20


@dataclass(frozen=True)
class MixingSettings:
    """Mixer settings. There is one predictor per context length in `orders` (bytes), plus one for the current word.

    Log-odds for at most 2**`table_bits` frequent (context, byte) pairs are broadcast, at 16 bytes
    each. The rest are joined, so this setting does not affect scores. The weights and adaptive map are
    updated every `update_every` bytes at their respective learning rates. They have the most to learn at
    the start of a text, so they are also updated after 1, 2, 4, 8... bytes of the first block.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    table_bits: int = 20
    update_every: int = 128
    mixer_rate: float = 0.007
    refinement_rate: float = 0.02

    def __post_init__(self):
        if (
            len({*self.orders} & {*range(1, _HISTORY_BYTES + 1)}) < len(self.orders)
            or not 8 <= self.table_bits <= 20
        ):
            raise ValueError(
                f"orders are distinct and run from 1 to {_HISTORY_BYTES}, and table_bits from 8 to 20"
            )

    @property
    def n_predictors(self) -> int:
        return len(self.orders) + 1


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing language model. `evidence` holds the counts for every context in the training corpus."""

    evidence: ContextCounts
    settings: MixingSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: MixingSettings = MixingSettings(),
        text: str = "text",
    ) -> "ContextMixer":
        """Count the bytes that follow each context across all texts, after ASCII lowercasing.

        Duplicate rows are counted each time. An unseen context gives every bit a probability of 0.5.
        """
        texts = docs.select(text_or_empty(text).alias("text"))
        return cls(
            ContextCounts.count(
                texts, partial(_TextSliceEvents, settings), 1 << settings.table_bits
            ),
            settings,
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace `n_bytes`, `bits`, `bits_per_byte` and `score`, the log10 probability of the text.

        All four include the end marker, the only byte scored for null or empty text. Identical texts get identical
        results. Texts are never truncated or split: a task holds the contexts of full texts and mixes them in blocks.
        """
        row = unique_column_name(docs, "row")
        docs = numbered(docs, row)
        return self.with_scores(docs, docs, row, text)

    def with_scores(
        self, rows: DataFrame, docs: DataFrame, row: str, text: str = "text"
    ) -> DataFrame:
        """Score `docs` and left join the results onto `rows`. The join key `row` must come from `numbered`."""
        texts = docs.select(col(row).alias("row"), text_or_empty(text).alias("text"))
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {"row": "bigint", **_MEASURE_SCHEMA}.items()
        )
        extract_events = partial(_TextSliceEvents, self.settings)
        score_batch = partial(_score_texts, self.settings)
        scores = checkpoint_to_storage(
            self.evidence.map_texts(texts, extract_events, score_batch, schema)
        )
        return lookup_join(
            rows.drop(*_MEASURE_SCHEMA),
            scores.withColumnRenamed("row", row).hint("merge"),
            [row],
            "left",
        )


class _TextSliceEvents:
    """Per-predictor events for a text slice. Text bytes and end markers form one ragged array indexed by `offsets`.

    An *n-gram* packs a byte and the longest context that fits with it into 64 bits. It determines the events of
    all orders up to that length, so those predictors store one event per n-gram table entry, and `codes` maps
    each byte to its n-gram. Only the remaining predictors need to count and look up one event per byte.
    """

    def __init__(self, settings: MixingSettings, texts: pa.Array):
        data, valid_mask, self.offsets = _normalize_and_pad_texts(texts)
        self.values = data[_HISTORY_BYTES:][valid_mask]
        self.depths = _word_prefix_lengths(data)[valid_mask]
        self.by_gram = [*(order < _HISTORY_BYTES for order in settings.orders), False]
        max_order = max(compress(settings.orders, self.by_gram), default=0)
        context_mask = np.uint64(2**64 - 2 ** (64 - 8 * max_order))
        n_bytes = len(self.values)

        ngram_table = _NgramTable(n_bytes)
        span = slice(0, 0)
        self.codes = np.empty(n_bytes, np.uint32)
        self.events = [
            np.empty(0 if uses_ngrams else n_bytes, np.uint64)
            for uses_ngrams in self.by_gram
        ]
        # View the eight bytes before each position as one integer, with the most recent byte most significant.
        histories = np.ndarray(len(valid_mask), "<u8", data, strides=1)
        for history, is_valid in zip(
            split_into_cache_blocks(histories), split_into_cache_blocks(valid_mask)
        ):
            history = history.copy()[is_valid]
            span = slice(span.stop, span.stop + len(history))
            next_bytes = self.values[span].astype(np.uint64)
            self.codes[span] = ngram_table.codes_of(history & context_mask | next_bytes)
            for predictor, order in enumerate(
                (*settings.orders, self.depths[span] + 1)
            ):
                if not self.by_gram[predictor]:
                    self.events[predictor][span] = _hash_events(
                        history, order, next_bytes, predictor
                    )
        self.n_grams = ngram_table.count
        ngrams = ngram_table.listed[: ngram_table.count]
        for predictor, order in compress(enumerate(settings.orders), self.by_gram):
            self.events[predictor] = _hash_events(
                ngrams, order, ngrams & 255, predictor
            )

    def tallies(self) -> Iterator[EventCounts]:
        """Yield event counts per predictor. Events are sorted in place, so the slice cannot be scored afterwards."""
        ngram_counts = np.zeros(self.n_grams, np.int64)
        for codes in split_into_cache_blocks(self.codes):
            np.add.at(ngram_counts, codes, 1)
        for events, uses_ngrams in zip(self.events, self.by_gram):
            weights = ngram_counts[events.argsort()] if uses_ngrams else None
            events.sort()
            starts = np.flatnonzero(run_start_mask(events))
            yield events[starts], (
                np.add.reduceat(weights, starts)
                if uses_ngrams
                else np.diff(starts, append=len(events))
            )


class _NgramTable:
    """Dictionary encoder for n-grams. A code is an index into `listed`, where common n-grams tend to come first.

    Each hash slot keeps the code of the first n-gram to claim it. Colliding n-grams get a new entry per occurrence.
    """

    def __init__(self, capacity: int):
        self.listed = np.empty(capacity, np.uint64)
        self.count = 0
        self._codes = np.zeros(1 << _GRAM_SLOT_BITS, np.uint32)

    def codes_of(self, ngrams: np.ndarray) -> np.ndarray:
        slots = (ngrams * _HASH_MULTIPLIERS[0] >> 64 - _GRAM_SLOT_BITS).view(np.int64)
        codes = self._codes.take(slots, mode="clip")
        miss_indices = (
            np.flatnonzero(self.listed.take(codes, mode="clip") != ngrams)
            if self.count
            else np.arange(len(ngrams))
        )
        insert_indices, first_code, self.count = (
            miss_indices[codes[miss_indices] == 0],
            self.count,
            self.count + len(miss_indices),
        )
        self.listed[first_code : self.count], codes[miss_indices] = ngrams[
            miss_indices
        ], np.arange(first_code, self.count, dtype=np.uint32)
        self._codes[slots[insert_indices]] = codes[insert_indices]
        return codes


def _hash_events(
    history: np.ndarray, order: int | np.ndarray, next_bytes: np.ndarray, predictor: int
) -> np.ndarray:
    """Build a predictor's events by combining the hash of each history's last `order` bytes with the next byte."""
    events = history >> np.uint64(8 * (_HISTORY_BYTES - order))
    # Offset by one, since zero would hash to the same value for every predictor.
    events += 1
    events *= _HASH_MULTIPLIERS[predictor]
    events &= ~np.uint64(255)
    events |= next_bytes
    return events


def _normalize_and_pad_texts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase each text, prepend history padding and append an end marker.

    Return the bytes, a mask of the bytes to predict (starting after the first padding), and text offsets into those.
    """
    prefix, suffix, separator = (
        pa.scalar(bytes([_END_MARKER]) * size, pa.large_binary())
        for size in (_HISTORY_BYTES, 1, 0)
    )
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
    data, offsets = to_ragged_bytes(
        pc.binary_join_element_wise(prefix, lowercased, suffix, separator)
    )
    valid_mask = np.ones(len(data), bool)
    valid_mask[offsets[:-1, None] + np.arange(_HISTORY_BYTES)] = False
    return (
        data,
        valid_mask[_HISTORY_BYTES:],
        offsets - _HISTORY_BYTES * np.arange(len(offsets)),
    )


def _word_prefix_lengths(data: np.ndarray) -> np.ndarray:
    """Return the length of the word prefix before each byte, capped at seven. Skips the first history padding."""
    chunks, size = [], 8 * PIECE_SIZE
    for start in range(_HISTORY_BYTES, len(data), size):
        window = data[start - _HISTORY_BYTES : start + size]
        lengths = ((window > 0x20) & (window != _END_MARKER)).view(np.uint8)
        # Each pass doubles the lookback distance.
        for lag in (1, 2, 4):
            lengths[lag:] += (lengths[lag:] == lag).view(np.uint8) * lengths[:-lag]
        chunks.append((lengths - (lengths >> 3))[_HISTORY_BYTES - 1 : -1])
    return np.concatenate(chunks)


def _score_texts(
    settings: MixingSettings,
    rows: pa.Array,
    texts: _TextSliceEvents,
    evidence: list[np.ndarray],
) -> pa.RecordBatch:
    """Score texts in groups of similar length, longest first."""
    n_bytes = np.diff(texts.offsets)
    bits = np.zeros(len(n_bytes))
    longest_first = np.argsort(-n_bytes)
    workspace = _allocate_workspace(settings)
    for start in range(0, len(bits), _NUM_LANES):
        lanes = longest_first[start : start + _NUM_LANES]
        batches = _iter_block_batches(texts, evidence, lanes, settings.update_every)
        bits[lanes] = _compute_code_lengths(batches, len(lanes), settings, workspace)
    return pa.record_batch(
        [rows, n_bytes, bits, bits / n_bytes, -log10(2) * bits],
        ["row", *_MEASURE_SCHEMA],
    )


@dataclass(frozen=True)
class _BlockBatch:
    """A batch of blocks from several texts. Arrays are (block, byte); `log_odds` is (predictor, block, byte, bit).

    Each slice in `steps` selects one block per active lane. Bytes after an end marker are masked out by
    `real` and may hold arbitrary values, since they are never scored.
    """

    values: np.ndarray
    gates: np.ndarray
    log_odds: np.ndarray
    real: np.ndarray
    steps: list[slice]


def _iter_block_batches(
    texts: _TextSliceEvents, evidence: list[np.ndarray], lanes: np.ndarray, size: int
) -> Iterator[_BlockBatch]:
    starts = texts.offsets[lanes]
    stops = texts.offsets[lanes + 1]
    prefix_masks = sliding_window_view(np.arange(2 * size) < size, size)[::-1]
    for offset in range(0, stops[0] - starts[0], size * _STEPS_PER_BLOCK_BATCH):
        block_starts = (
            starts + offset + size * np.arange(_STEPS_PER_BLOCK_BATCH)[:, None]
        )
        is_active = block_starts < stops
        steps = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(is_active.sum(axis=1)).tolist())
            if bounds[0] < bounds[1]
        ]
        block_starts, valid_mask = (
            block_starts[is_active],
            prefix_masks[np.minimum((stops - block_starts)[is_active], size)],
        )
        codes, values, prefix_lengths = (
            _gather_blocks(array, block_starts, size)
            for array in (texts.codes, texts.values, texts.depths)
        )
        codes = codes.astype(np.intp)
        packed = np.empty((len(evidence), *valid_mask.shape), np.uint64)
        for out, log_odds, uses_ngrams in zip(packed, evidence, texts.by_gram):
            if uses_ngrams:
                log_odds.take(codes, mode="clip", out=out)
            else:
                out[:] = _gather_blocks(log_odds, block_starts, size)
        yield _BlockBatch(
            values,
            _GATE_BY_DEPTH.take(prefix_lengths),
            packed[..., None].view(np.int8),
            valid_mask,
            steps,
        )


def _gather_blocks(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Gather `size` values from each start offset, padding past the end with the last value."""
    if starts.max() + size > len(values):
        return values.take(starts[:, None] + np.arange(size), mode="clip")
    return np.ndarray(
        (len(values) - size + 1, size), values.dtype, values, strides=values.strides * 2
    )[starts]


def _compute_code_lengths(
    batches: Iterator[_BlockBatch],
    n_lanes: int,
    settings: MixingSettings,
    workspace: Callable,
) -> np.ndarray:
    """Return the code length in bits of each lane's text. All log-odds are for the observed bit.

    Arrays have shape (..., lane, byte, bit), matching the evidence layout to avoid transposes.
    """
    n_predictors = settings.n_predictors
    weights = np.full(
        (n_predictors, n_lanes, _NUM_GATES, 8),
        1.1 / n_predictors * LOG_ODDS_STEP,
        np.float32,
    )
    weight_sets = weights.reshape(n_predictors, -1, 8)
    gate_offsets = np.arange(n_lanes)[:, None] * _NUM_GATES
    gate_ids = np.arange(_NUM_GATES, dtype=np.uint8)[:, None, None]
    adaptive_map = _AdaptiveMap(n_lanes, settings)
    nats = np.zeros(n_lanes)
    # np.minimum and np.maximum with array bounds are several times faster than np.clip.
    lower_bound, upper_bound = (
        np.full((settings.update_every, 8), limit, np.float32)
        for limit in (-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT)
    )
    spans = _split_first_block(settings.update_every)
    for batch in batches:
        for step in batch.steps:
            for span in spans:
                gates = batch.gates[step, span]
                valid_mask = batch.real[step, span]
                n_active = step.stop - step.start
                inputs, mixed, signs, scratch, error_buffer = workspace(gates.shape)
                inputs[:] = batch.log_odds[:, step, span]
                _mix_log_odds(
                    inputs, weight_sets, gate_offsets[:n_active] + gates, mixed, scratch
                )
                np.maximum(
                    np.minimum(mixed, upper_bound[span], out=mixed),
                    lower_bound[span],
                    out=mixed,
                )

                _BIT_SIGNS.take(
                    batch.values[step, span], axis=0, mode="clip", out=signs
                )
                probabilities = adaptive_map.predict_and_learn(
                    mixed, signs, scratch, error_buffer
                )
                # The last lane has the shortest text.
                if not valid_mask[-1, -1]:
                    probabilities[~valid_mask] = 1
                nats[:n_active] -= np.log(probabilities, out=probabilities).sum(
                    axis=(1, 2)
                )

                inputs *= _complement_probability(np.exp(mixed, out=mixed), mixed)
                one_hot_gates = (gates == gate_ids).astype(np.float32).swapaxes(0, 1)
                weights[:, :n_active] += (
                    settings.mixer_rate * LOG_ODDS_STEP**2 * (one_hot_gates @ inputs)
                )
            spans = [slice(None)]
    return nats / log(2)


def _split_first_block(size: int) -> list[slice]:
    """Split the first block of a text at each power of two."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(1 << power for power in range((size - 1).bit_length())), size]
        )
    ]


def _allocate_workspace(settings: MixingSettings) -> Callable:
    """Return a function mapping a (lane, byte) shape to the input array and four scratch arrays in one reused buffer."""
    n_arrays = settings.n_predictors + 4
    # Unlike NumPy's, Arrow's buffers are cache-line aligned, which speeds up vectorized arithmetic.
    buffer = pa.allocate_buffer(
        n_arrays * _NUM_LANES * settings.update_every * 8 * np.float32().nbytes
    )

    @cache
    def get_views(shape: tuple[int, int]) -> tuple[np.ndarray, ...]:
        views = np.ndarray((n_arrays, *shape, 8), np.float32, buffer)
        return views[:-4], *views[-4:]

    return get_views


def _mix_log_odds(
    inputs: np.ndarray,
    weights: np.ndarray,
    weight_indices: np.ndarray,
    mixed: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Write the weighted sum of the predictors' log-odds to `mixed`. `weight_indices` selects each byte's weight set."""
    np.multiply(
        weights[0].take(weight_indices, axis=0, mode="clip", out=mixed),
        inputs[0],
        out=mixed,
    )
    for predictor in range(1, len(inputs)):
        mixed += np.multiply(
            weights[predictor].take(weight_indices, axis=0, mode="clip", out=scratch),
            inputs[predictor],
            out=scratch,
        )


def _complement_probability(odds: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.divide(1, np.add(odds, 1, out=out), out=out)


class _AdaptiveMap:
    """Additive log-odds corrections, indexed by lane, bit position and the rounded log-odds of a 1 bit."""

    def __init__(self, n_lanes: int, settings: MixingSettings):
        n_bins = 2 * _LOG_ODDS_LIMIT + 1
        centres = (
            np.arange(n_lanes * 8, dtype=np.float32) * n_bins + _LOG_ODDS_LIMIT
        ).reshape(n_lanes, 1, 8)
        self._centres = centres.repeat(settings.update_every, axis=1)
        self._errors = np.zeros(n_lanes * 8 * n_bins, np.float32)
        self._rate = settings.refinement_rate

    def predict_and_learn(
        self,
        mixed: np.ndarray,
        signs: np.ndarray,
        scratch: np.ndarray,
        error_buffer: np.ndarray,
    ) -> np.ndarray:
        """Compute the refined probability of each bit in a block from the current map, then update the map."""
        np.multiply(mixed, signs, out=scratch)
        centres = self._centres[: len(mixed), : mixed.shape[1]]
        bin_indices = np.add(
            np.rint(scratch, out=scratch), centres, out=scratch
        ).astype(np.intp)
        (self._errors * self._rate).take(bin_indices, mode="wrap", out=scratch)
        scratch *= signs
        odds = np.exp(np.add(scratch, mixed, out=scratch), out=scratch)
        errors = _complement_probability(odds, error_buffer)
        odds *= errors
        errors *= signs
        np.add.at(self._errors, bin_indices.ravel(), errors.ravel())
        return odds
