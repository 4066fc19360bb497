"""LSH banding: find texts that share a signature band. This is the only step that processes every text.

Each text is identified by its `tag`, a 64-bit hash. Its (bucket, tag) entries are packed into binary
blocks and shuffled to bounded-size shards, which drop the many singleton buckets. Two entries prove
that a bucket is shared, so once a task has sent two in one batch, its remaining entries bypass the
shard. This limits skew: a hot bucket with a third of the corpus sends its shard two entries per task.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bassin.llm.batches import (
    to_binary_array,
    distinct,
    to_ragged_bytes,
    positions_in_runs,
    run_start_mask,
    slice_texts,
)
from bassin.llm.shingling import ShingleSimilarity
from bassin.llm.steps import checkpoint_to_storage
from bassin.operators.joins import lookup_join

_ENTRIES_PER_SHARD = 1 << 17

# Small enough for a chunk's shingles to stay in the CPU cache during repeated hashing.
_CHUNK_BYTES = 192 << 10

# Limit on shared buckets cached per task. An evicted bucket only sends two more entries to its shard.
_MAX_CACHED_BUCKETS = 1 << 20


def find_candidate_groups(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return candidate duplicate groups as distinct (`leader`, `tag`) rows, given (`tag`, `text`) rows.

    A bucket's leader is its minimum tag, and a group is the union of the buckets with the same leader.
    Any two texts that share a band therefore share a group, without enumerating pairs. A text with exact
    duplicates is in a group even if no other text is similar. Texts without shingles are excluded.
    """
    n_shards = max(1, ceil(texts.count() * similarity.n_bands / _ENTRIES_PER_SHARD))
    # Sort by tag so that exact duplicates are adjacent and task retries route entries deterministically.
    sorted_texts = texts.select("tag", "text").sortWithinPartitions("tag")
    packed_entries = sorted_texts.mapInArrow(
        partial(_build_shard_batches, similarity, n_shards),
        "shard bigint, entries binary",
    )
    shared_entries = checkpoint_to_storage(
        packed_entries.groupBy("shard").applyInArrow(
            _find_shared_bucket_entries, "bucket bigint, tag bigint"
        )
    )
    leaders = shared_entries.groupBy("bucket").agg(F.min("tag").alias("leader"))
    return checkpoint_to_storage(
        lookup_join(shared_entries, leaders, ["bucket"])
        .select("leader", "tag")
        .distinct()
    )


def _build_shard_batches(
    similarity: ShingleSimilarity, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed entries for each text's band buckets, plus a bucket keyed by its tag to catch exact duplicates."""
    shared_buckets = previous_tag = np.empty(0, np.uint64)
    for batch in batches:
        tags = batch["tag"].to_numpy().view(np.uint64)
        is_new = run_start_mask(tags) & ~_isin_sorted(tags, previous_tag)
        keys = _compute_bucket_keys(
            batch["text"].filter(is_new), tags[is_new], similarity
        )
        tags_with_shingles = np.append(previous_tag, keys[:, 0])
        duplicate_tags = np.intersect1d(tags[~is_new], tags_with_shingles)
        previous_tag = tags_with_shingles[-1:]

        order = np.argsort(keys.ravel())
        entries = np.column_stack(
            [keys.ravel()[order], keys[:, 0][order // keys.shape[1]]]
        )
        positions = positions_in_runs(entries[:, 0])
        bypass_mask = (positions >= 2) | _isin_sorted(entries[:, 0], shared_buckets)
        shared_buckets = distinct(
            np.append(shared_buckets[:_MAX_CACHED_BUCKETS], entries[positions == 1, 0])
        )
        yield _partition_by_bucket(entries[~bypass_mask], n_shards)
        yield _build_bypass_batch(
            np.concatenate(
                [
                    entries[bypass_mask],
                    np.column_stack([duplicate_tags, duplicate_tags]),
                ]
            )
        )


def _compute_bucket_keys(
    texts: pa.Array, tags: np.ndarray, similarity: ShingleSimilarity
) -> np.ndarray:
    """Return one row per text with shingles: its tag followed by its band keys."""
    rows = [np.empty((0, 1 + similarity.n_bands), np.uint64)]
    for chunk in slice_texts(texts, _CHUNK_BYTES):
        row_indices, keys = similarity.band_keys(texts[chunk])
        rows.append(np.column_stack([tags[chunk][row_indices], keys]))
    return np.concatenate(rows)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "left") < np.searchsorted(
        sorted_values, values, "right"
    )


def _partition_by_bucket(entries: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Range-partition entries into one packed row per shard. Entries must be sorted by bucket."""
    shards = ((entries[:, 0] >> 1) // -(-(1 << 63) // n_shards)).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(shards))
    return _pack_shard_batch(shards[starts], entries, starts)


def _build_bypass_batch(entries: np.ndarray) -> pa.RecordBatch:
    """Pack entries already known to be shared into one row with its own negative shard id."""
    shard = -1 - (
        xxhash.xxh3_64_intdigest(entries.tobytes(), TaskContext.get().partitionId())
        >> 1
    )
    return _pack_shard_batch(np.array([shard]), entries, np.array([0]))[: len(entries)]


def _pack_shard_batch(
    shards: np.ndarray, entries: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    packed = to_binary_array(entries.ravel(), 2 * np.append(starts, len(entries)))
    return pa.record_batch({"shard": shards, "entries": packed.cast(pa.binary())})


def _find_shared_bucket_entries(parcels: pa.Table) -> pa.Table:
    buckets, tags = (
        to_ragged_bytes(parcels["entries"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, 2)
        .T
    )
    if parcels["shard"][0].as_py() >= 0:
        order = np.argsort(buckets)
        order = order[_is_duplicate_sorted(buckets[order])]
        order = order[np.lexsort((tags[order], buckets[order]))]
        buckets, tags = buckets[order], tags[order]
        is_first = run_start_mask(buckets) | run_start_mask(tags)
        buckets, tags = buckets[is_first], tags[is_first]
        is_shared = _is_duplicate_sorted(buckets) | (buckets == tags)
        buckets = buckets[is_shared]
        tags = tags[is_shared]
    return pa.table({"bucket": buckets, "tag": tags})


def _is_duplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    starts = np.append(run_start_mask(sorted_values), True)
    return ~(starts[:-1] & starts[1:])
