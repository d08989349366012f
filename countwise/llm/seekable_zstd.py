"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a seek table in a skippable frame. Any Zstandard
decoder can read it sequentially, and decoders that support the seek table get random access.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_TABLE_HEADER_FORMAT = "<II"  # magic, payload size
SEEK_TABLE_ENTRY_FORMAT = "<II"  # compressed size, uncompressed size
SEEK_TABLE_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class FrameWriter:
    """Packs records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self.plain_bytes = 0
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        self.plain_bytes += len(record)
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(
            SEEK_TABLE_FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(SEEK_TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(
            struct.pack(SEEK_TABLE_ENTRY_FORMAT, len(frame), len(self._pending))
        )
        self._pending = bytearray()


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(SEEK_TABLE_FOOTER_FORMAT)
        footer_offset = file.seek(0, io.SEEK_END) - footer_bytes
        n_frames, flags, magic = struct.unpack(
            SEEK_TABLE_FOOTER_FORMAT, self._read(footer_offset, footer_bytes)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a plain Zstandard seek table")
        table_bytes = n_frames * struct.calcsize(SEEK_TABLE_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            SEEK_TABLE_ENTRY_FORMAT,
            self._read(footer_offset - table_bytes, table_bytes),
        )
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, stop = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._read(start, stop - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
