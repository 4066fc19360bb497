"""Byte-pair encoding (BPE) by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes yields the same two tokens. Of the tokens that end a prefix, exactly one
is therefore compatible with the last token of the preceding prefix. A *prefix table* stores that
token for each byte position. An entry depends only on earlier bytes of the same piece, so text can
be appended or edited without re-encoding what precedes it.
"""

from collections.abc import Sequence

import numpy as np
import regex
from tokenizers import Regex, pre_tokenizers

# Pre-tokenization regex for byte-level tokenizers. Each match is a piece, and tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This engine matches tiktoken's letter and digit classes. `regex` uses a newer Unicode version with larger ones.
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

# A space followed by non-whitespace always starts a piece, regardless of context.
_NEXT_CUT = regex.compile(r" \S")
_PREVIOUS_CUT = regex.compile(r"(?r) \S")

_PAIR_CACHE_SIZE = 1 << 18


class PrefixEncoder:
    """BPE encoder for `tokens` in rank order: every single byte, plus merges of two lower-ranked tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._widths = [len(token) for token in tokens]
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._verdicts: dict[tuple[int, int], bool] = {}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                self._halves[rank] = self._last_merge(rank, token)
                self._merges[self._halves[rank]] = rank

    def table(self, text: str) -> list[int]:
        """Build the prefix table for a text."""
        return [
            token for piece in _pre_tokenize(text) for token in self._extend([], piece)
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking from the end of a prefix table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= self._widths[ids[-1]]
        return ids[::-1]

    def edit(
        self, text: str, table: np.ndarray, start: int, stop: int, replacement: str
    ) -> tuple[np.ndarray, int]:
        """Return the prefix table after replacing `text[start:stop]`, and the number of recomputed entries.

        Only the words around the edit are pre-tokenized again. A piece whose start offset is unchanged
        reuses its entries up to the edit.
        """
        prev_boundary = _PREVIOUS_CUT.search(text, 0, start)
        next_boundary = _NEXT_CUT.search(text, stop)
        low = prev_boundary.start() if prev_boundary else 0
        high = next_boundary.start() if next_boundary else len(text)
        start_byte = len(text[:low].encode())
        edit_byte = len(text[:start].encode())

        reusable, end_byte = {}, start_byte
        for piece in _pre_tokenize(text[low:high]):
            reusable[end_byte] = table[
                end_byte : min(end_byte + len(piece), edit_byte)
            ].tolist()
            end_byte += len(piece)

        entries, n_reused = [], 0
        for piece in _pre_tokenize(text[low:start] + replacement + text[stop:high]):
            reused = reusable.get(start_byte + len(entries), [])[: len(piece)]
            n_reused += len(reused)
            entries += self._extend(reused, piece)
        return (
            np.concatenate(
                [table[:start_byte], np.array(entries, table.dtype), table[end_byte:]]
            ),
            len(entries) - n_reused,
        )

    def _extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover the whole piece."""
        get_rank = self._ranks.get
        get_cached = self._verdicts.get
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(end - 1, 0, -1):
                token = get_rank(piece[start:end])
                if token is not None:
                    pair = table[start - 1], token
                    is_compatible = get_cached(pair)
                    if is_compatible or (is_compatible is None and self._decide(pair)):
                        break
            else:
                token = self._ranks[piece[:end]]
            table.append(token)
        return table

    def _decide(self, pair: tuple[int, int]) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        self._verdicts[pair] = self._stay_apart(*pair)
        return self._verdicts[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge across their boundary takes priority.

        Undoes the tokens' merges in reverse order. Ties in rank go to the leftmost merge.
        """
        rank_limit = len(self._widths)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False

    def _last_merge(self, rank: int, token: bytes) -> tuple[int, int]:
        """Return the token pair produced by applying all lower-ranked merges to the token's bytes."""
        for split in range(1, len(token)):
            pair = self._ranks.get(token[:split], rank), self._ranks.get(
                token[split:], rank
            )
            if all(
                part < rank or self._widths[part] == 1 for part in pair
            ) and self._stay_apart(*pair):
                return pair
        raise ValueError(f"token {rank} is no merge of two earlier tokens")


def _pre_tokenize(text: str) -> list[bytes]:
    return [piece.encode() for piece, _ in _SPLITTER.pre_tokenize_str(text)]
