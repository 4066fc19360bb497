"""Fast paths for extracting records from simple JSON inside Spark tasks.

Spark extracts a record by parsing and reserializing it, which takes several passes to preserve numeric
literals. These helpers produce identical output, or return None when that cannot be guaranteed.
"""

import json
import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

# ASCII escapes, surrogate escapes and the integer -0, which Spark's parser rewrites when serializing.
_ODD_ESCAPE = re.compile(rb"\\(?:/|u00[0-7]|u[dD])")
_MINUS_ZERO = re.compile(rb"-0[,\]}]")
_ESCAPE_PATTERN = re.compile(rb"\\(?:\\|u(....))")
_UTF8_FOUR_BYTE_LEAD = 0xF0

_STRING_PATTERN = r'"(?:[ !#-\[\]-\x{D7FF}\x{E000}-\x{FFFF}]|\\["\\bfnrt])*"'
_NUMBER_PATTERN = r"(?:0|-?[1-9]\d{0,17}|-?(?:0|[1-9]\d*)\.\d+)"
_SCALAR_PATTERN = f"(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null)"


def _build_object_pattern(value_pattern: str) -> str:
    return rf"\{{(?:{_STRING_PATTERN}:(?:{value_pattern})(?:,{_STRING_PATTERN}:(?:{value_pattern}))*)?\}}"


_NESTED_OBJECT_PATTERN = _build_object_pattern(
    f"{_SCALAR_PATTERN}|{_build_object_pattern(_SCALAR_PATTERN)}"
)
_RECORD_PATTERN = _build_object_pattern(
    rf"{_SCALAR_PATTERN}|{_NESTED_OBJECT_PATTERN}|\[(?:{_SCALAR_PATTERN}(?:,{_SCALAR_PATTERN})*)?\]"
)


def extract_member_records(
    text: bytes, member: str, dropped_keys: Iterable[str] = ()
) -> list[bytes] | None:
    """Extract the elements of the array `member` from a valid JSON object, minified and without `dropped_keys`."""
    data = np.frombuffer(text, np.uint8)
    text = data[_string_literal_mask(text) | (data > ord(" "))].tobytes()
    if (
        data.max() >= _UTF8_FOUR_BYTE_LEAD
        or _MINUS_ZERO.search(text)
        or _ODD_ESCAPE.search(text)
    ):
        return None
    text = _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)).encode() if match[1] else match[0], text
    )
    prefix = f'"{member}":'.encode()
    members = _split_top_level_items(text)
    arrays = [item[len(prefix) :] for item in members if item.startswith(prefix)]
    try:
        text.decode()
        json.loads(
            b"{%b}" % b",".join(item for item in members if not item.startswith(prefix))
        )
    except ValueError:
        return None
    if len(arrays) != 1 or not arrays[0].startswith(b"["):
        return None
    records = _split_top_level_items(arrays[0])
    dropped_prefixes = tuple(f'"{name}":'.encode() for name in dropped_keys)
    return (
        [_drop_keys(record, dropped_prefixes) for record in records]
        if dropped_prefixes
        else records
    )


def extract_record_lines(texts: Iterable[str | None]) -> list[str | None]:
    """Convert valid arrays with one compact object per line (the collected file format) to JSON Lines; others yield None."""
    bodies = [_strip_array_brackets(text or "") for text in texts]
    if not any(bodies):
        return [None] * len(bodies)
    matches = pc.match_substring_regex(
        [f"{body},\n" for body in bodies], rf"\A(?:{_RECORD_PATTERN},\n)+\z"
    ).to_pylist()
    return [
        body.replace(",\n", "\n") if is_match else None
        for body, is_match in zip(bodies, matches)
    ]


def _strip_array_brackets(text: str) -> str:
    text = text.rstrip("\n")
    return (
        text[1:-1].strip("\n") if text.startswith("[\n{") and text.endswith("]") else ""
    )


def _string_literal_mask(text: bytes) -> np.ndarray:
    unescaped = (
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__") if b"\\" in text else text
    )
    return np.logical_xor.accumulate(np.frombuffer(unescaped, np.uint8) == ord('"'))


def _split_top_level_items(text: bytes) -> list[bytes]:
    """Split a compact JSON array into its elements, or a compact object into its members."""
    data = np.frombuffer(text, np.uint8) * ~_string_literal_mask(text)
    # Brackets and braces differ only in bit 0x20, so setting it lets one comparison match both.
    braces = data | 0x20
    opens, closes, commas = map(
        np.flatnonzero, (braces == ord("{"), braces == ord("}"), data == ord(","))
    )
    split_offsets = commas[
        opens.searchsorted(commas) - closes.searchsorted(commas) == 1
    ].tolist()
    return [
        text[start + 1 : stop]
        for start, stop in pairwise([0, *split_offsets, len(text) - 1])
        if stop > start + 1
    ]


def _drop_keys(record: bytes, key_prefixes: tuple[bytes, ...]) -> bytes:
    if not record.startswith(b"{"):
        return record
    return b"{%b}" % b",".join(
        member
        for member in _split_top_level_items(record)
        if not member.startswith(key_prefixes)
    )
