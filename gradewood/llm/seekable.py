"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

Any `zstd` tool can decompress the whole file, because the seek table is a skippable frame.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from gradewood.errors import GradewoodError

# Constants and layouts from the format specification, all little-endian.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_FOOTER = "<IBI"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFileError(GradewoodError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


class FrameWriter:
    """Appends frames to a stream. The file is valid once `finish` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        table = np.array(self._entries, _ENTRY).tobytes() + footer
        self._stream.write(struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Loads a file's seek table, then reads individual frames on demand."""

    def __init__(self, stream: BinaryIO, name: str) -> None:
        self._stream = stream
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER_SIZE
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, _FOOTER_SIZE)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError(
                f"{name} does not end in a seek table with checksums"
            )
        table_size = n_frames * _ENTRY.itemsize
        self._entries = np.frombuffer(
            self._read(table_end - table_size, table_size), _ENTRY
        )
        self._starts = _starts(self._entries["compressed"])
        self.plain_starts = _starts(self._entries["plain"])

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after validating its size and checksum."""
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        frame = self._read(self._starts[index], compressed_size)
        error_message = f"frame {index} of {self._name} is damaged"
        try:
            if zstandard.frame_content_size(frame) != decompressed_size:
                raise CorruptFileError(error_message)
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(error_message) from error
        if _checksum(content) != checksum:
            raise CorruptFileError(error_message)
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError(f"{self._name} is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _starts(sizes: np.ndarray) -> list[int]:
    return (np.cumsum(sizes, dtype=np.int64) - sizes).tolist()
