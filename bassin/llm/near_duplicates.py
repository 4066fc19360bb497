"""Detect near-duplicate documents using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from bassin.llm.batches import (
    dictionary_encode_words,
    hash_values,
    generate_odd_multipliers,
    splitmix64,
    text_or_empty,
    with_measures,
)
from bassin.llm.shingling import ShingleSimilarity, distinct_per_row
from bassin.llm.similarity_classes import (
    TilingConfig,
    fingerprint,
    assign_similarity_classes,
)
from bassin.llm.steps import checkpoint_to_storage
from bassin.operators.frames import unique_column_name
from bassin.operators.joins import lookup_join

_EMPTY_BIN = np.iinfo(np.uint64).max

# When few shingles remain, rounds are batched so that each iteration computes about this many hashes.
_SKETCH_BATCH_SIZE = 8192


@dataclass(frozen=True)
class WordShingleSimilarity(ShingleSimilarity):
    """Similarity over word shingles, after ASCII lowercasing."""

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
        return hash_values(words)[codes], offsets

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute sketches by hashing every shingle into a bin each round. A bin keeps its earliest round's minimum.

        The first `size` rounds choose the bin by hash. The next `size` each target one fixed bin, so every
        bin gets filled. Later rounds cannot change a full sketch, and long texts need only one round.
        """
        shingle_sets = distinct_per_row(shingles, offsets)
        row_ids = np.repeat(
            np.arange(len(shingle_sets)),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        shingles = np.concatenate([shingles[:0], *shingle_sets])
        sketches = np.full((len(shingle_sets), size), _EMPTY_BIN)
        seeds = generate_odd_multipliers(2 * size)
        next_round = 0
        while len(shingles):
            rounds = np.arange(
                next_round,
                min(next_round + 1 + _SKETCH_BATCH_SIZE // len(shingles), 2 * size),
            )[:, None]
            hashes = splitmix64(shingles ^ seeds[rounds])
            bins = np.where(
                rounds < size,
                ((hashes >> 40) * size >> 24).astype(np.int64),
                rounds - size,
            )
            values = rounds.astype(np.uint64) << 40 | hashes & (1 << 40) - 1
            np.minimum.at(
                sketches.ravel(), (row_ids * size + bins).ravel(), values.ravel()
            )
            has_empty_bin = (sketches.max(axis=1) == _EMPTY_BIN)[row_ids]
            shingles = shingles[has_empty_bin]
            row_ids = row_ids[has_empty_bin]
            next_round = next_round + len(rounds)
        return sketches


def near_duplicate_components(
    docs: DataFrame,
    similarity: WordShingleSimilarity = WordShingleSimilarity(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the lowest doc_id in its connected
    component of near duplicates) and `kept` (whether `doc_id` equals `component_id`).

    A text shorter than the shingle width yields one shingle. Texts that are null or have no words yield none and
    never match. Identical texts always match, so duplicate rows get identical results; a shared id alone is not a
    match. `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    clustered = checkpoint_to_storage(
        assign_similarity_classes(texts, similarity, tiling)
    )
    min_ids = clustered.groupBy("class_id").agg(F.min("doc_id").alias("least_id"))
    components = lookup_join(
        clustered.select("fingerprint", "class_id").distinct(), min_ids, ["class_id"]
    )

    def count_shingles(batch: pa.Array) -> list[list[int]]:
        return [[len(shingle_set) for shingle_set in similarity.sets(batch)]]

    with_counts = with_measures(texts, "n_shingles bigint", count_shingles, col("text"))
    fingerprinted = with_counts.select(
        "doc_id", "n_shingles", fingerprint("text").alias("fingerprint")
    )
    component_id = coalesce("least_id", "doc_id")
    return lookup_join(fingerprinted, components, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: WordShingleSimilarity = WordShingleSimilarity(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each connected component, preserving all columns.

    Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    Texts that are null or have no words never match, so they are kept.
    """
    clustered = assign_similarity_classes(
        docs.select("doc_id", text_or_empty("text").alias("text")), similarity, tiling
    )
    doc_key = struct("doc_id", "fingerprint")
    ranked = checkpoint_to_storage(
        clustered.select(
            "class_id",
            struct(isnull("doc_id"), doc_key.alias("identity")).alias("rank"),
        )
    )
    representatives = ranked.groupBy("class_id").agg(F.min("rank").alias("best"))
    key_col = unique_column_name(docs, "identity")
    duplicate_keys = (
        lookup_join(ranked, representatives, ["class_id"])
        .filter("rank != best")
        .select(col("rank.identity").alias(key_col))
    )
    keyed = docs.withColumn(
        key_col,
        struct("doc_id", fingerprint(text_or_empty("text")).alias("fingerprint")),
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(duplicate_keys.distinct(), key_col, "anti")
        .drop(key_col)
    )
