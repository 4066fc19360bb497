"""Split large JSON files at record boundaries so that each task parses a bounded amount of data.

Validation is left to Spark's parser. A file is valid if and only if all of its splits are valid.
"""

from collections.abc import Iterator
from math import inf
from typing import BinaryIO, NamedTuple

import numpy as np

# An `ARRAY` split lacks brackets at its split boundaries. A `LINES` split contains only complete lines.
ARRAY, LINES = "array", "lines"

# Layout of text that has already been validated and normalized to one record per line.
RECORDS_LAYOUT = "records"

_WHITESPACE = b" \t\r\n"
_IS_DELIMITER = np.isin(np.arange(256), list(b'"[]{},\n'))
_DEPTH_CHANGE = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(
    np.arange(256), list(b"]}")
)


class FileSplit(NamedTuple):
    """A byte range from `start` to `stop` (exclusive, or EOF if None). A split with no `layout` is the whole file."""

    number: int
    layout: str | None
    start: int
    stop: int | None

    def read(self, stream: BinaryIO, max_bytes: int) -> bytes:
        stream.seek(self.start)
        content = bytearray()
        while block := stream.read(
            1 << 20 if self.stop is None else self.stop - self.start - len(content)
        ):
            content += block
            if len(content) > max_bytes:
                raise ValueError(f"a record has more than {max_bytes} bytes")
        if self.layout != ARRAY:
            return bytes(content)
        return b"[" * (self.number > 0) + content + b"]" * (self.stop is not None)


def compute_splits(
    stream: BinaryIO, split_bytes: int, file_size: float = inf
) -> list[FileSplit]:
    """Compute splits of about `split_bytes`, delimited by a comma or newline that is excluded from both splits.

    `file_size` is required for streams that cannot seek past EOF.
    """
    layout, split_offsets = (
        _find_split_offsets(stream, split_bytes, file_size)
        if len(stream.read(split_bytes + 1)) > split_bytes
        else (None, [])
    )
    byte_ranges = zip(
        [0, *(offset + 1 for offset in split_offsets)], [*split_offsets, None]
    )
    return [
        FileSplit(index, layout if split_offsets else None, *byte_range)
        for index, byte_range in enumerate(byte_ranges)
    ]


def _find_split_offsets(
    stream: BinaryIO, split_bytes: int, file_size: float
) -> tuple[str | None, list[int]]:
    """Detect the file's layout and return it with the split offsets.

    A file is JSON Lines if its first line ends at nesting depth 0 and more content follows.
    Otherwise it is treated as a single JSON value.
    """
    start, first_byte = _next_non_whitespace(stream, 0)
    split_offsets, in_first_line = [], True
    for offsets, delimiters, depths in _scan_delimiters(stream, start, split_bytes):
        split_offsets += offsets[(delimiters == ord(",")) & (depths == 1)][-1:].tolist()
        if (
            in_first_line
            and (line_ends := np.flatnonzero(delimiters == ord("\n"))).size
        ):
            in_first_line = False
            if depths[line_ends[0]] == 0:
                if _next_non_whitespace(stream, int(offsets[line_ends[0]]))[1]:
                    return LINES, list(
                        _find_line_split_offsets(stream, split_bytes, file_size)
                    )
                break
    return (ARRAY, split_offsets) if first_byte == b"[" else (None, [])


def _next_non_whitespace(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset and value of the first non-whitespace byte at or after `offset`. The value is empty at EOF."""
    stream.seek(offset)
    while block := stream.read(1 << 16):
        content = block.lstrip(_WHITESPACE)
        offset += len(block) - len(content)
        if content:
            return offset, content[:1]
    return offset, b""


def _scan_delimiters(
    stream: BinaryIO, offset: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scan for brackets, commas and newlines outside JSON strings.

    For each block, yield the delimiters' offsets, their byte values and the nesting depth after each one.
    """
    stream.seek(offset)
    n_quotes, depth, is_escaped = 0, 0, False
    while block := stream.read(block_bytes):
        block = (
            (b"_" + block[1:] if is_escaped else block)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")
        )
        data = np.frombuffer(block, np.uint8)
        indices = np.flatnonzero(_IS_DELIMITER[data])
        indices = indices[(n_quotes + np.cumsum(data[indices] == ord('"'))) % 2 == 0]
        depth_changes = _DEPTH_CHANGE[data[indices]]
        yield offset + indices, data[indices], depth + np.cumsum(depth_changes)
        offset = offset + len(block)
        n_quotes = n_quotes + block.count(b'"')
        depth = depth + depth_changes.sum()
        is_escaped = block.endswith(b"\\")


def _find_line_split_offsets(
    stream: BinaryIO, split_bytes: int, file_size: float
) -> Iterator[int]:
    """Repeatedly seek ahead by `split_bytes` and yield the offset of the next newline. Skipped bytes are not read."""
    offset = split_bytes
    while offset < file_size:
        stream.seek(offset)
        if not (block := stream.read(min(split_bytes, 1 << 12))):
            return
        if b"\n" in block:
            offset += block.index(b"\n")
            yield offset
            offset += split_bytes
        else:
            offset += len(block)
