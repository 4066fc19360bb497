"""Hashed term-frequency vectors of documents, used as input to latent semantic analysis (LSA).

The feature groups are words; byte bigrams, which capture case, symbols and language; and the distance
to the previous occurrence of each word and word trigram, which captures repetition. A few more
features encode length, because a short text's frequencies should be compared with those of other
short texts.
"""

import numpy as np
import pyarrow as pa

from bassin.llm.batches import (
    dictionary_encode_words,
    to_ragged_bytes,
    hash_values,
    generate_odd_multipliers,
    offsets_to_row_indices,
    splitmix64,
)

_WORD_TERMS = 480
_PAIR_TERMS = 512
_DISTANCE_TERMS = 16
_LENGTH_TERMS = 15
N_TERMS = _WORD_TERMS + _PAIR_TERMS + 2 * _DISTANCE_TERMS + _LENGTH_TERMS

_LENGTH_WEIGHT = 0.3


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return `N_TERMS` features per text: square roots of each group's relative frequencies, then length features."""
    words, codes, offsets = dictionary_encode_words(texts)
    hashes = hash_values(words)[codes]
    row_indices = offsets_to_row_indices(offsets)
    in_same_text = row_indices[:-2] == row_indices[2:]
    first_multiplier, second_multiplier = generate_odd_multipliers(2)
    trigram_hashes = (
        hashes[:-2] * first_multiplier + hashes[1:-1] * second_multiplier + hashes[2:]
    )[in_same_text]
    trigram_row_indices = row_indices[2:][in_same_text]
    feature_groups = (
        (row_indices, (hashes % _WORD_TERMS).astype(np.int64), _WORD_TERMS),
        (*_byte_pairs(texts), _PAIR_TERMS),
        (row_indices, _distance_terms(hashes, row_indices), _DISTANCE_TERMS),
        (
            trigram_row_indices,
            _distance_terms(trigram_hashes, trigram_row_indices),
            _DISTANCE_TERMS,
        ),
    )
    sqrt_frequencies = [
        _sqrt_term_frequencies(len(texts), *group) for group in feature_groups
    ]
    return np.hstack(
        [*sqrt_frequencies, _length_terms(np.diff(offsets))], dtype=np.float32
    )


def _length_terms(n_words: np.ndarray) -> np.ndarray:
    """Encode word counts in log-scale bins, two per doubling, interpolating between the nearest two.

    All long texts fall into the last bin.
    """
    bin_position = np.minimum(2 * np.log2(1 + n_words), _LENGTH_TERMS - 1)
    return _LENGTH_WEIGHT * np.sqrt(
        np.maximum(1 - np.abs(bin_position[:, None] - np.arange(_LENGTH_TERMS)), 0)
    )


def _sqrt_term_frequencies(
    n_texts: int, row_indices: np.ndarray, terms: np.ndarray, n_terms: int
) -> np.ndarray:
    counts = np.bincount(
        row_indices * n_terms + terms, minlength=n_texts * n_terms
    ).reshape(n_texts, n_terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _byte_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hashed term of each byte bigram. Each text is left-padded with a space."""
    data, offsets = to_ragged_bytes(texts)
    previous = np.append(np.uint16(0), data)
    previous[offsets] = 0x20
    terms = (splitmix64(np.arange(1 << 16, dtype=np.uint64)) % _PAIR_TERMS).astype(
        np.int16
    )
    return offsets_to_row_indices(offsets), terms[previous[:-1] << 8 | data]


def _distance_terms(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each hash's previous occurrence in its text, or 0 if none."""
    keys = splitmix64(hashes + row_indices.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(keys))
    distances[order[1:]] = np.where(
        keys[order[1:]] == keys[order[:-1]], np.diff(order), 0
    )
    return np.minimum(np.frexp(distances)[1], _DISTANCE_TERMS - 1)
