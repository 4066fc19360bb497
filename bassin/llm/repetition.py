"""Quality filters for repetition within a document, computed with a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form a longest-common-prefix
(LCP) interval. The depth of the innermost interval containing a suffix is the length of the longest
repeat starting at that position. Those that also cannot be extended to the left are maximal repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, greatest, lit, size, split

from bassin.llm.batches import (
    WORD_PATTERN,
    dictionary_encode_words,
    to_ragged_bytes,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    text_or_empty,
    with_measures,
)

# Characters that are rare in prose and common in markup, tables and noise.
SYMBOLS = b"#*$%&|<>"

# Base rule thresholds: minimum word count, maximum percentage of words in repeated n-grams, and n-gram size.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, covered_chars bigint, "
    "longest_repeat bigint, repeat_spans array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Repetition thresholds. Repeats of at least `shortest_repeat` words may cover at most
    `covered_fraction` of the word characters, and no repeat may exceed `longest_repeat` words.
    """

    shortest_repeat: int = 4
    covered_fraction: float = 0.3
    longest_repeat: int = 200

    def __post_init__(self):
        if self.shortest_repeat < 1:
            raise ValueError("a repeat has at least one word")


def with_repetition_metrics(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Compute per-document repetition metrics and flags in one pass without a shuffle. Adds or replaces:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, and `n_dup_lines` (lines that
      contain a word and duplicate an earlier line);
    - `n_repeat_words`, the number of words in 5-grams that occur at least twice, and `base_failed`;
    - `repeat_spans`, the union of the maximal repeats as word ranges, with its `covered_fraction`,
      and `longest_repeat` in words;
    - `kept`: whether the document passes the base rule and both `limits`.

    Words are compared without normalization, and occurrences of a repeat may overlap. Null or empty
    text gets zero for every metric and fails the base rule. Rows are evaluated independently, so
    duplicates get identical results and other columns may hold any values. Memory usage scales with
    the longest text.
    """
    metrics_df = with_measures(
        docs,
        _METRICS_SCHEMA,
        partial(_compute_metrics, limits.shortest_repeat),
        text_or_empty(text_col),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    covered_fraction = col("covered_chars") / greatest("word_chars", lit(1))
    within_limits = (covered_fraction <= limits.covered_fraction) & (
        col("longest_repeat") <= limits.longest_repeat
    )
    return metrics_df.withColumns(
        {
            "n_dup_lines": _count_duplicate_lines(text_or_empty(text_col)),
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (size(lines) - size(array_distinct(lines))).cast("bigint")


def _compute_metrics(shortest_repeat: int, texts: pa.Array) -> tuple:
    words, codes, offsets = dictionary_encode_words(texts)
    row_indices = offsets_to_row_indices(offsets)
    word_lengths = pc.utf8_length(words).to_numpy()[codes]
    repeat_lengths = _maximal_repeats(codes, offsets)
    is_covered = _repeat_coverage_mask(repeat_lengths, shortest_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_indices, repeat_lengths)
    return (
        np.diff(offsets),
        row_sums(word_lengths, offsets),
        row_sums(_symbol_counts(words)[codes], offsets),
        row_sums(_repeat_coverage_mask(repeat_lengths, WINDOW_WORDS), offsets),
        row_sums(word_lengths * is_covered, offsets),
        longest_repeat,
        _covered_spans(is_covered, row_indices, offsets),
    )


def _symbol_counts(words: pa.Array) -> np.ndarray:
    data, offsets = to_ragged_bytes(words)
    return row_sums(np.isin(data, list(SYMBOLS)), offsets)


def _maximal_repeats(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the maximal repeat starting at each word, or 0 if there is none.

    All texts share one suffix array. Each gets a disjoint alphabet and its own end sentinel, so that
    no common prefix crosses a text boundary.
    """
    sentinel_positions = offsets[1:] + np.arange(len(offsets) - 1)
    symbols = np.insert(codes.astype(np.int64) + 1, offsets[1:], 0)
    symbols += offsets_to_row_indices(np.append(0, sentinel_positions + 1)) << 32
    suffixes, lcp = suffix_array(symbols)
    depth = np.empty(len(symbols), np.int64)
    depth[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    extends_left = np.append(0, depth[:-1]) > depth
    return np.delete(np.where(extends_left, 0, depth), sentinel_positions)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor. The last symbol must be unique.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only the suffixes that are still tied.
    The saved ranks then give the LCP lengths, one bit per doubling step.
    """
    suffixes = np.argsort(symbols)
    tied = np.arange(len(symbols))
    keys = symbols[suffixes]
    rank = np.empty(len(symbols), np.int32)
    ranks_by_level = []
    while len(tied):
        is_run_start = run_start_mask(keys)
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        unsorted = suffixes[tied]
        keys = (rank[unsorted].astype(np.int64) << 32) | rank[
            unsorted + (1 << len(ranks_by_level))
        ]
        order = np.argsort(keys)
        suffixes[tied], keys = unsorted[order], keys[order]
        ranks_by_level.append(rank.copy())

    nonzero_lcp_indices = np.flatnonzero(~run_start_mask(symbols[suffixes]))
    previous = suffixes[nonzero_lcp_indices - 1]
    current = suffixes[nonzero_lcp_indices]
    length = np.zeros(len(nonzero_lcp_indices), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        length[rank[previous + length] == rank[current + length]] += 1 << level
    lcp = np.zeros(len(symbols), np.int64)
    lcp[nonzero_lcp_indices] = length
    return suffixes, lcp


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least `min_length` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _covered_spans(
    is_covered: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the spans of consecutive covered words in each text, relative to its first word."""
    boundaries = np.append(
        np.flatnonzero(run_start_mask(2 * row_indices + is_covered)), len(is_covered)
    )
    is_span = is_covered[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    stops = boundaries[1:][is_span]
    text_starts = offsets[row_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )
