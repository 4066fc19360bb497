"""Next-byte counts for each context in a corpus, stored in a table that scales with the corpus.

An *event* is a 64-bit key: a 56-bit hash of a predictor and its context, followed by the next byte.
Its *evidence* is eight signed bytes holding the log-odds of each bit of that byte. A bounded number
of frequent events are broadcast; the rest are looked up with a join, which gives the same result.

There are too many events to store one per row. They are shuffled as sorted arrays, partitioned into
*buckets* by their leading bits so that all events for a context are co-located.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, octet_length, shiftright, struct

from bassin.llm.batches import (
    to_binary_array,
    distinct,
    to_ragged_bytes,
    sizes_to_offsets,
    run_start_mask,
    slice_texts,
)
from bassin.llm.steps import checkpoint_to_storage

# Quantization step for stored log-odds.
LOG_ODDS_STEP = 1 / 14

# Sorted distinct events and their counts.
EventCounts = tuple[np.ndarray, np.ndarray]

# Approximate bytes of training text per bucket, which bounds the counts a task holds in memory.
_BUCKET_BYTES, _LEAST_BUCKET_BITS = 4 << 20, 10

# Use large slices, since each slice emits or requests every distinct event once.
_CHUNK_BYTES = 8 << 20

# Texts whose row ids differ only in this many low bits are scored by the same task.
_GROUP_BITS = 11

# Events per block, sized to keep the working arrays in the CPU cache.
PIECE_SIZE = 24 << 10

_CONTEXTS_PER_ROW = 128
_EMPTY_COUNTS = np.empty(0, np.uint64), np.empty(0, np.int64)


class SliceEvents(Protocol):
    """Events of a text slice. `events` lists each at least once, and `tallies` yields their partial counts."""

    events: list[np.ndarray]

    def tallies(self) -> Iterable[EventCounts]: ...


EventExtractor = Callable[[pa.Array], SliceEvents]


@dataclass(frozen=True)
class ContextCounts:
    """Bucketed counts. Each `table` row holds a `bucket` and packed `events` and `counts`; no context spans rows."""

    table: DataFrame
    bucket_bits: int
    frequent: Broadcast

    @classmethod
    def count(
        cls, texts: DataFrame, events_of: EventExtractor, n_slots: int
    ) -> "ContextCounts":
        """Count the events in `text` and broadcast the most frequent per hash slot. `n_slots` must be a power of two."""
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        bits = max(_LEAST_BUCKET_BITS, (n_bytes // _BUCKET_BYTES).bit_length())
        schema = "bucket bigint, events binary, counts binary"
        partial_counts = texts.mapInArrow(
            partial(_count_events, events_of, bits), schema
        )
        table = checkpoint_to_storage(
            partial_counts.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(_merge_bucket_counts, schema)
        )

        schema = "slot bigint, count bigint, event bigint, evidence bigint"
        candidates = table.mapInArrow(
            partial(_select_broadcast_candidates, n_slots), schema
        )
        top_per_slot = candidates.groupBy("slot").agg(
            F.max(struct("count", "event", "evidence")).alias("best")
        )
        entries = np.column_stack(
            top_per_slot.select("best.event", "best.evidence").toArrow().columns
        ).view(np.uint64)
        # Empty slots hold a sentinel event that hashes to a different slot, so they never match.
        frequent = np.zeros((n_slots, 2), np.uint64)
        frequent[0, 0] = 1
        frequent[_slots(entries[:, 0], n_slots)] = entries
        return cls(table, bits, texts.sparkSession.sparkContext.broadcast(frequent))

    def map_texts(
        self,
        texts: DataFrame,
        events_of: EventExtractor,
        step: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `step(rows, events, evidence)` to slices of `texts`, a materialized DataFrame of `row` and `text`.

        `step` receives the output of `events_of` for the slice, with each event overwritten in place by its evidence.
        Row ids must have been assigned in storage order. Lookup requests for a slice's rare events are keyed
        by its first row id, so sorting places the responses immediately before its texts.
        """
        build_requests = partial(
            _build_lookup_requests, events_of, self.frequent, self.bucket_bits
        )
        requests = texts.mapInArrow(
            build_requests, "bucket bigint, events binary, row bigint"
        )
        combined = self.table.unionByName(
            requests, allowMissingColumns=True
        ).withColumn("asks", isnotnull("row"))
        combined = combined.repartition("bucket").sortWithinPartitions("bucket", "asks")
        responses = checkpoint_to_storage(
            combined.mapInArrow(
                _resolve_lookup_requests, "row bigint, bucket bigint, evidence binary"
            )
        )

        combined = responses.unionByName(texts, allowMissingColumns=True).withColumn(
            "is_text", isnull("bucket")
        )
        combined = combined.repartition(
            shiftright("row", _GROUP_BITS)
        ).sortWithinPartitions("row", "is_text", "bucket")
        return combined.mapInArrow(
            partial(_with_log_odds, events_of, self.frequent, step), schema
        )


def split_into_cache_blocks(*arrays: np.ndarray) -> list[np.ndarray]:
    """Split the arrays into views small enough to fit in the CPU cache."""
    return [
        array[start : start + PIECE_SIZE]
        for array in arrays
        for start in range(0, len(array), PIECE_SIZE)
    ]


def _slots(events: np.ndarray, n_slots: int) -> np.ndarray:
    slots = events >> 65 - n_slots.bit_length()
    slots ^= events & 255
    return slots.view(np.int64)


def _unpack_column(
    batch: pa.RecordBatch, column: str, kind: type = np.uint64
) -> np.ndarray:
    return to_ragged_bytes(batch[column])[0].view(kind)


def _unpack_event_counts(batch: pa.RecordBatch) -> EventCounts:
    return _unpack_column(batch, "events"), _unpack_column(batch, "counts", np.int64)


def _pack_batch(
    buckets: np.ndarray, starts: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Build a batch with one row per offset in `starts`, holding its bucket and its segment of each array."""
    columns = {
        name: to_binary_array(array, np.append(starts, len(array))).cast(pa.binary())
        for name, array in arrays.items()
    }
    return pa.record_batch({"bucket": buckets.astype(np.int64), **columns})


def _pack_by_bucket(
    bits: int, events: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    buckets = events >> 64 - bits
    starts = np.flatnonzero(run_start_mask(buckets))
    return _pack_batch(buckets[starts], starts, events=events, **arrays)


def _group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `column`, including across batch boundaries."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy(zero_copy_only=False)
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
            ):
                yield keys[start], batch[start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def _merge_counts(partial_counts: Iterable[EventCounts]) -> EventCounts:
    events, counts = map(np.concatenate, zip(*partial_counts))
    order = events.argsort(kind="stable")
    events = events[order]
    starts = np.flatnonzero(run_start_mask(events))
    return events[starts], np.add.reduceat(counts[order], starts)


def _count_events(
    events_of: EventExtractor, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in slice_texts(batch["text"], _CHUNK_BYTES):
            events, counts = _merge_counts(
                events_of(batch["text"][text_slice]).tallies()
            )
            yield _pack_by_bucket(bits, events, counts=counts)


def _merge_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, group in _group_consecutive_rows(batches, "bucket"):
        events, counts = _merge_counts(map(_unpack_event_counts, group))
        starts = np.flatnonzero(run_start_mask(events >> 8))[::_CONTEXTS_PER_ROW]
        yield _pack_batch(
            np.full(len(starts), bucket), starts, events=events, counts=counts
        )


def _select_broadcast_candidates(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the most frequent event per hash slot within each bucket."""
    for _, group in _group_consecutive_rows(batches, "bucket"):
        events, counts = event_counts = _merge_counts(map(_unpack_event_counts, group))
        slots = _slots(events, n_slots)
        order = np.lexsort((-counts, slots))
        top_indices = np.sort(order[run_start_mask(slots[order])])
        columns = (
            slots[top_indices],
            counts[top_indices],
            events[top_indices],
            _compute_kt_log_odds(event_counts, events[top_indices]),
        )
        yield pa.record_batch(
            [column.view(np.int64) for column in columns],
            ["slot", "count", "event", "evidence"],
        )


def _compute_kt_log_odds(event_counts: EventCounts, queries: np.ndarray) -> np.ndarray:
    """Compute Krichevsky-Trofimov log-odds. Each bit narrows the range of events sharing the query's prefix."""
    events = event_counts[0]
    cum_counts = sizes_to_offsets(event_counts[1])
    low = cum_counts[events.searchsorted(queries >> 8 << 8)]
    high = cum_counts[events.searchsorted(queries | 255, "right")]
    evidence = np.empty((len(queries), 8), np.int8)
    for bit_index, shift in enumerate(range(7, -1, -1)):
        middle = cum_counts[events.searchsorted((queries >> shift | 1) << shift)]
        is_one = queries >> shift & 1 == 1
        log_odds = np.rint(
            np.log((high - middle + 0.5) / (middle - low + 0.5)) / LOG_ODDS_STEP
        ).clip(-127, 127)
        evidence[:, bit_index] = np.where(is_one, log_odds, -log_odds)
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return evidence.view(np.uint64).ravel()


def _find_rare_events(
    events: list[np.ndarray], broadcast_keys: np.ndarray
) -> np.ndarray:
    """Return the sorted distinct events missing from the broadcast table."""
    misses = [
        block.compress(
            broadcast_keys.take(_slots(block, len(broadcast_keys)), mode="clip")
            != block
        )
        for block in split_into_cache_blocks(*events)
    ]
    return distinct(np.concatenate(misses))


def _build_lookup_requests(
    events_of: EventExtractor,
    frequent: Broadcast,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    broadcast_keys = frequent.value[:, 0].copy()
    for batch in batches:
        row_ids = batch["row"].to_numpy()
        starts = np.flatnonzero(
            run_start_mask(row_ids >> _GROUP_BITS)
            | run_start_mask(row_ids - np.arange(len(row_ids)))
        )
        for start, stop in pairwise([*starts.tolist(), len(row_ids)]):
            texts = batch["text"][start:stop]
            for text_slice in slice_texts(texts, _CHUNK_BYTES):
                rare_events = _find_rare_events(
                    events_of(texts[text_slice]).events, broadcast_keys
                )
                row_id = row_ids[start + text_slice.start]
                # A slice with no rare events sends an empty request, because the response marks where the slice starts.
                requests = (
                    _pack_by_bucket(bits, rare_events)
                    if len(rare_events)
                    else _pack_batch(
                        np.array([~row_id]), np.array([0]), events=rare_events
                    )
                )
                yield requests.append_column(
                    "row", pa.array(np.full(len(requests), row_id))
                )


def _resolve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in _group_consecutive_rows(batches, "bucket"):
        event_counts = _EMPTY_COUNTS
        for is_request, group in _group_consecutive_rows(bucket_batches, "asks"):
            if not is_request:
                event_counts = _merge_counts(map(_unpack_event_counts, group))
                continue
            for requests in group:
                data, offsets = to_ragged_bytes(requests["events"])
                queries, inverse = np.unique(data.view(np.uint64), return_inverse=True)
                evidence = to_binary_array(
                    _compute_kt_log_odds(event_counts, queries)[inverse], offsets // 8
                ).cast(pa.binary())
                yield requests.select(["row", "bucket"]).append_column(
                    "evidence", evidence
                )


def _replace_with_log_odds(
    events: list[np.ndarray], frequent: np.ndarray, rare_log_odds: np.ndarray
) -> list[np.ndarray]:
    """Replace each event with its log-odds in place. `rare_log_odds` aligns with the sorted distinct rare events."""
    blocks = split_into_cache_blocks(*events)
    miss_indices = []
    misses = []
    for block in blocks:
        broadcast_keys, log_odds = frequent.take(
            _slots(block, len(frequent)), axis=0, mode="clip"
        ).T
        miss_indices.append(np.flatnonzero(broadcast_keys != block))
        misses.append(block[miss_indices[-1]])
        block[:] = log_odds
    misses = np.concatenate(misses)
    order = misses.argsort()
    starts = np.flatnonzero(run_start_mask(misses[order]))
    if len(starts) != len(rare_log_odds):
        raise ValueError("the texts changed between two readings; they must be stored")
    misses[order] = rare_log_odds.repeat(np.diff(starts, append=len(misses)))
    for block, indices, start in zip(
        blocks, miss_indices, accumulate(map(len, miss_indices), initial=0)
    ):
        block[indices] = misses[start : start + len(indices)]
    return events


def _with_log_odds(
    events_of: EventExtractor,
    frequent: Broadcast,
    step: Callable[..., pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `step` to each slice. Rare events are recomputed, as they need several times the disk of their log-odds."""
    # NumPy allocates its own copy in huge pages, which speeds up random access into the table.
    table = frequent.value.copy()
    for is_text, group in _group_consecutive_rows(batches, "is_text"):
        batch = pa.concat_batches(list(group))
        if not is_text:
            rare_log_odds = _unpack_column(batch, "evidence")
            continue
        slice_events = events_of(batch["text"])
        yield step(
            batch["row"],
            slice_events,
            _replace_with_log_odds(slice_events.events, table, rare_log_odds),
        )
        # Avoid holding two slices in memory at once.
        del slice_events
