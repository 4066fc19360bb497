"""A k-nearest-neighbours (k-NN) quality classifier in a latent semantic analysis (LSA) space.

The projection and training vectors come from a bounded sample of labelled rows, so the model has a known
size and can be broadcast. Documents are scored in blocks by exact search over all training vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from bassin.llm.batches import (
    to_binary_array,
    to_ragged_bytes,
    text_or_empty,
    with_measures,
)
from bassin.llm.term_vectors import N_TERMS, term_vectors

# Caps the sampled term vectors at 200 MB, the most data ever collected to the driver.
MAX_EXAMPLES = 50_000

_BLOCK_ROWS = 128

# Cosine similarities within this tolerance are treated as ties.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VotingSettings:
    """Settings for fitting `dimensions` LSA components on up to `max_examples` labelled rows, sampled by id hash.

    The nearest `neighbours` examples, including ties, are weighted by cosine similarity raised to `sharpness`.
    """

    max_examples: int = 8192
    dimensions: int = 64
    neighbours: int = 15
    sharpness: float = 4.0

    def __post_init__(self):
        if (
            not 1 <= self.max_examples <= MAX_EXAMPLES
            or self.dimensions < 1
            or self.neighbours < 1
        ):
            raise ValueError(
                f"all settings are positive, and max_examples is at most {MAX_EXAMPLES}"
            )


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN model. `projection` embeds term vectors minus `centre`; `voters` are L2-normalized training embeddings."""

    centre: np.ndarray
    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    settings: VotingSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: VotingSettings = VotingSettings(),
    ) -> "NeighbourVote":
        """Fit the model on `docs` (doc_id, text) and `labels` (doc_id, label in [0, 1]).

        Null ids and labels are ignored, multiple labels for an id are averaged, and documents are
        deduplicated. Null text is treated as empty.
        """
        terms, sample_labels = _sample_examples(docs, labels, settings.max_examples)
        centre = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
        idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
        blocks = np.array_split(terms, len(terms) // 1024 + 1)
        scatter = sum(
            centred.T @ centred for centred in (block - centre for block in blocks)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(scatter * np.outer(idf, idf))
        projection = (
            idf[:, None]
            * eigenvectors[:, eigenvalues > 1e-9][:, -settings.dimensions :]
        )
        embeddings = np.concatenate(
            [_l2_normalize_rows((block - centre) @ projection) for block in blocks]
        )
        return cls(centre, projection, embeddings, sample_labels, settings)

    @property
    def prior(self) -> float:
        """Fallback score when no training example is similar: the smoothed mean label, or 0.5 with no labels."""
        return float(self.labels.sum() + 1) / (len(self.labels) + 2)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace `score`, a value in [0, 1] that depends only on the row's full text.

        Null text is treated as empty, and empty text is scored normally. No shuffle is required.
        """
        broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
            (self.centre, self.projection, self.voters, self.labels)
        )
        settings = self.settings

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            model = NeighbourVote(*broadcast_arrays.value, settings)
            blocks = (
                texts[start : start + _BLOCK_ROWS]
                for start in range(0, len(texts), _BLOCK_ROWS)
            )
            return [
                np.concatenate([model.vote(term_vectors(block)) for block in blocks])
            ]

        return with_measures(docs, "score double", score_batch, text_or_empty(text))

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Return the weighted k-NN scores for a block of term vectors."""
        if not len(self.labels):
            return np.full(len(terms), self.prior)
        similarities = (
            _l2_normalize_rows((terms - self.centre) @ self.projection) @ self.voters.T
        )
        kth = max(len(self.labels) - self.settings.neighbours, 0)
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= threshold[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbours] ** self.settings.sharpness
        weighted_sum, total_weight = (
            np.bincount(rows, values, len(terms))
            for values in (weights * self.labels[neighbours], weights)
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(terms), self.prior),
            where=total_weight > 0,
        ).clip(0, 1)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect term vectors and labels for at most `limit` documents. Only ids are shuffled to select the sample."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        col("label").between(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )

    def vectorize_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            to_binary_array(
                term_vectors(batch).ravel(), np.arange(len(batch) + 1) * N_TERMS
            )
        ]

    vectors = with_measures(
        texts, "terms binary", vectorize_batch, col("text"), chunk_bytes=256 << 10
    ).drop("text")
    sample = (
        vectors.distinct()
        .orderBy(xxhash64("doc_id", "terms"), "doc_id")
        .limit(limit)
        .toArrow()
    )
    terms = (
        to_ragged_bytes(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_TERMS)
    )
    return terms, sample["label"].to_numpy()


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
