"""Shingling and Jaccard similarity, shared by document-level and line-level deduplication."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa

from bassin.llm.batches import (
    distinct,
    generate_odd_multipliers,
    sizes_to_offsets,
    splitmix64,
)


@dataclass(frozen=True)
class ShingleSimilarity(ABC):
    """Matches texts whose sets of `width`-unit shingles have a Jaccard similarity of at least `threshold`.

    Signatures are split into LSH bands of `band_rows` values. The number of bands is chosen so that
    a pair exactly at the threshold shares no band with probability at most `miss_rate`.
    """

    threshold: float
    width: int
    band_rows: int
    miss_rate: float

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.width > 0
            and self.band_rows > 0
        ):
            raise ValueError(
                "threshold and miss_rate lie between 0 and 1, and width and band_rows are positive"
            )

    @abstractmethod
    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of nonzero integers."""

    @abstractmethod
    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute a signature of `size` values per row. Rows must be non-empty.

        Two signatures agree at a given position with probability equal to the rows' similarity.
        """

    @property
    def n_bands(self) -> int:
        return (
            1
            if self.threshold == 1
            else ceil(log(self.miss_rate) / log1p(-(self.threshold**self.band_rows)))
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit shingle hashes as a ragged array. A non-empty text shorter than `width` yields one shingle."""
        units, offsets = self.units(texts)
        lengths = np.diff(offsets)
        padding = self.width - 1
        counts = np.maximum(lengths - padding, lengths > 0)
        n_positions = len(units) + padding * len(texts)
        padded = np.zeros(n_positions + padding, np.uint64)
        padded[:n_positions][_prefix_mask(lengths, lengths + padding)] = units
        hashes = np.zeros(n_positions, np.uint64)
        base = generate_odd_multipliers(1)[0]
        for shift in range(self.width):
            hashes += padded[shift : shift + n_positions]
            hashes *= base
        return hashes[_prefix_mask(counts, lengths + padding)], sizes_to_offsets(counts)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return distinct_per_row(*self.shingles(texts))

    def band_keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the texts that have shingles and, for each, a 64-bit key per band."""
        shingles, offsets = self.shingles(texts)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        size = self.n_bands * self.band_rows
        signatures = self.signatures(
            shingles, np.append(offsets[nonempty_rows], offsets[-1]), size
        )
        bands = (signatures * generate_odd_multipliers(size)).reshape(
            len(nonempty_rows), self.n_bands, self.band_rows
        )
        return nonempty_rows, splitmix64(bands.sum(axis=2))

    def is_link(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_sizes * self._ratio.denominator
            >= union_sizes * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [distinct(values[start:stop]) for start, stop in pairwise(offsets.tolist())]


def _prefix_mask(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a flat mask selecting the first `counts[i]` of the `lengths[i]` values in each row."""
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
