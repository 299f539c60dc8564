"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard decoder can read the file as a regular stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Writes records to frames of about ``frame_bytes``, never splitting a record across frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.written_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        frame = self._compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(self._pending)))
        self.written_bytes += len(frame)
        self._pending.clear()


class FrameReader:
    """Reads and decompresses frames by index, with one seek and one read per frame."""

    def __init__(self, file: BinaryIO):
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.seek(max(file.seek(0, 2) - footer_bytes, 0))
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read().rjust(footer_bytes)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end with a plain Zstandard seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY_FORMAT)
        file.seek(footer_offset - table_bytes)
        entries = struct.iter_unpack(_ENTRY_FORMAT, file.read(table_bytes))
        self._file = file
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        self._decompress = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        start = self._offsets[index]
        end = self._offsets[index + 1]
        self._file.seek(start)
        return self._decompress(self._file.read(end - start))
