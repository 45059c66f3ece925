"""Read and write Zstandard seekable files with one independent frame per document.

    frame 0 | frame 1 | ... | skippable frame: the caller's index | skippable frame: seek table

The seek table lists each frame's compressed size, uncompressed size and checksum. Any Zstandard
tool can decompress the whole file, producing the concatenated documents.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants and layouts of the Zstandard seekable format.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


class DamagedFile(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Appends frames to a stream. Call ``finish`` to write the index and seek table."""

    def __init__(self, sink: pa.NativeFile):
        self._out = sink
        self._compressor = zstandard.ZstdCompressor()
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress and write one frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, index: bytes) -> None:
        """Write the trailer containing the index and seek table."""
        compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(index)
        self._append(_pack_skippable_frame(INDEX_MAGIC, compressed_index), b"")
        footer = FOOTER.pack(
            len(self._table) // TABLE_ENTRY.size, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._out.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._out.write(frame)
        self._table += TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads ``index`` and ``plain_sizes`` from the trailer and provides random access to frames."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = np.append(0, compressed_sizes.cumsum()).tolist()
        self.plain_sizes = uncompressed_sizes[:-1]
        self.index = self._decompress(
            self._offsets[-2] + SKIPPABLE_HEADER.size, self._offsets[-1]
        )

    def read(self, frame_index: int) -> bytes:
        """Read and decompress one frame, then verify its checksum."""
        content = self._decompress(
            self._offsets[frame_index], self._offsets[frame_index + 1]
        )
        if _checksum(content) != self._checksums[frame_index]:
            raise DamagedFile(f"frame {frame_index} does not match its checksum")
        return content

    def _seek_table(self) -> np.ndarray:
        end = self._source.size() - FOOTER.size
        if end > 0:
            n_frames, flags, magic = FOOTER.unpack(
                self._source.read_at(FOOTER.size, end)
            )
            length = n_frames * TABLE_ENTRY.size
            if (flags, magic) == (CHECKSUM_FLAG, FOOTER_MAGIC) and 0 < length < end:
                table = np.frombuffer(self._source.read_at(length, end - length), "<u4")
                return table.reshape(n_frames, 3).astype(np.int64)
        raise DamagedFile("the file does not end in a seek table")

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(
                self._source.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise DamagedFile(
                f"the frame at byte {start} cannot be decompressed"
            ) from error
