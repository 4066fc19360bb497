"""Token id shards in the Zstandard seekable format. Any zstd tool can decompress one to the raw ids.

    one frame per document   the document's token ids, compressed independently
    skippable frame          bytes per id, number of leading null doc_ids, then every doc_id
    skippable frame          seek table (compressed size, decompressed size and checksum per frame), then the footer

All integers are little-endian. A checksum is the low 32 bits of the XXH64 of the decompressed frame.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from bassin.llm.batches import sizes_to_offsets
from bassin.llm.tokenizing import TOKEN_ID_DTYPE

# Magic numbers for a generic skippable frame, the seek table and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_FRAME_HEADER = "<II"
_INDEX_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")]
)


class CorruptShardError(ValueError):
    """Raised when a shard is truncated, malformed or fails checksum validation."""


class ShardWriter:
    """Builds a shard in memory. Documents must be added in doc_id order, nulls first."""

    def __init__(self, id_bytes: int, level: int):
        self._stored_id = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.content = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        token_ids = np.frombuffer(ids, TOKEN_ID_DTYPE)
        if token_ids.max(initial=0) > np.iinfo(self._stored_id).max:
            raise ValueError(
                f"document {doc_id} has an id that does not fit {self._stored_id.itemsize} bytes"
            )
        uncompressed = token_ids.astype(self._stored_id).tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> bytearray:
        index = struct.pack(
            _INDEX_HEADER, self._stored_id.itemsize, self.doc_ids.count(None)
        )
        index += np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8").tobytes()
        self._add_frame(_build_skippable_frame(_SKIPPABLE_MAGIC, index), b"")
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self.content += _build_skippable_frame(
            _SEEK_TABLE_MAGIC,
            np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
        )
        return self.content

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        self.content += frame


class ShardReader:
    """Loads the seek table and document index from the end of a shard, then reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = file.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptShardError("the shard does not end in a seek table")
        table_size = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(footer_start - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._offsets = sizes_to_offsets(self._entries["packed"])

        index = self._frame(n_frames - 1)[struct.calcsize(_FRAME_HEADER) :]
        id_bytes, n_nulls = struct.unpack_from(_INDEX_HEADER, index)
        doc_ids = np.frombuffer(index, "<i8", offset=struct.calcsize(_INDEX_HEADER))
        self._stored_id = np.dtype(f"<u{id_bytes}")
        self.doc_ids: list[int | None] = [None] * n_nulls + doc_ids[n_nulls:].tolist()
        self.starts: list[int] = sizes_to_offsets(
            self._entries["unpacked"] // id_bytes
        ).tolist()

    def ids(self, frame_index: int) -> bytes:
        _, size, checksum = self._entries[frame_index].tolist()
        try:
            uncompressed = zstandard.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be unpacked"
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != (size, checksum):
            raise CorruptShardError(f"frame {frame_index} does not match its checksum")
        return (
            np.frombuffer(uncompressed, self._stored_id)
            .astype(TOKEN_ID_DTYPE)
            .tobytes()
        )

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._entries["packed"][frame_index])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("the shard is cut off")
        self._file.seek(offset)
        return self._file.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
