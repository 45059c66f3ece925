"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple

VERSION_LINE = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Gzip member header whose only extra field, "sl", holds the compressed and uncompressed lengths.
# Crawlers write this field so that readers can skip a record without decompressing it.
SKIP_HEADER = struct.Struct("<4s6xH2sHII")
SKIP_HEADER_START = (GZIP_MAGIC + b"\x08\x04", 12, b"sl", 8)
GZIP_TRAILER = struct.Struct("<II")

HEADER_READ_BYTES = 1024
BLOCK_READ_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


class WarcRecord(NamedTuple):
    """A record's file offset, its headers keyed by lowercase name, and a lazy block reader."""

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def pack_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join([VERSION_LINE, *lines, f"Content-Length: {len(block)}"])
    record = b"".join([warc_header.encode(), BLANK_LINE, block, BLANK_LINE])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    compressed_length = SKIP_HEADER.size + len(compressed) + GZIP_TRAILER.size
    gzip_header = SKIP_HEADER.pack(*SKIP_HEADER_START, compressed_length, len(record))
    return gzip_header + compressed + GZIP_TRAILER.pack(zlib.crc32(record), len(record))


def scan_records(source: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records with parsed headers. Blocks are lazy and only readable until the next record.

    Unread blocks are skipped, or decompressed and discarded if the gzip member's length is unknown.
    """
    while prefix := source.read(SKIP_HEADER.size):
        offset = source.seek(-len(prefix), io.SEEK_CUR)
        if prefix.startswith(GZIP_MAGIC):
            yield from _read_gzip_record(
                source, offset, _parse_compressed_length(prefix)
            )
        elif prefix[:1].isspace():
            source.read(len(prefix) - len(prefix.lstrip()))
        else:
            headers, length = _read_headers(source)
            block_end = source.tell() + length
            yield WarcRecord(offset, headers, partial(_read_exactly, source, length))
            _seek_to(source, block_end)


def parse_http_response(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and the dechunked, decompressed body of an HTTP message.

    Crawlers often store a decoded body with the original headers, so a body that cannot be
    decoded with the declared encoding is returned unchanged.
    """
    raw_headers, _, body = block.partition(BLANK_LINE)
    status_line, *lines = raw_headers.decode("latin-1").lower().split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    status_match = re.match(r"http/\S+ (\d{3})", status_line)
    with suppress(ValueError):
        body = (
            _decode_chunked_body(body)
            if "chunked" in headers.get("transfer-encoding", "")
            else body
        )
    with suppress(zlib.error):
        if headers.get("content-encoding") in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    return int(status_match[1]) if status_match else None, body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


def _parse_compressed_length(header: bytes) -> int | None:
    *signature, length, _ = SKIP_HEADER.unpack(header.ljust(SKIP_HEADER.size))
    return (
        length
        if tuple(signature) == SKIP_HEADER_START and length > SKIP_HEADER.size
        else None
    )


def _read_gzip_record(
    source: BinaryIO, offset: int, compressed_length: int | None
) -> Iterator[WarcRecord]:
    member = io.BufferedReader(_GzipMemberReader(source), HEADER_READ_BYTES)
    headers, length = _read_headers(member)
    remaining_bytes = length

    def read_block() -> bytes:
        nonlocal remaining_bytes
        block, remaining_bytes = _read_exactly(member, length), 0
        return block

    yield WarcRecord(offset, headers, read_block)
    if remaining_bytes and compressed_length:
        _seek_to(source, offset + compressed_length)
        return
    while remaining_bytes:
        remaining_bytes -= len(
            _read_exactly(member, min(remaining_bytes, BLOCK_READ_BYTES))
        )
    if member.read(BLOCK_READ_BYTES).strip():
        raise CorruptArchiveError("a gzip member holds more than one record")


def _seek_to(source: BinaryIO, offset: int) -> None:
    source.seek(offset - 1)
    _read_exactly(source, 1)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise CorruptArchiveError("a record is cut short")
    return content


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Return the headers and block length, unfolding lines and comma-joining repeated headers."""
    if not stream.readline(HEADER_READ_BYTES).startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with its version")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record does not state its length")
    return headers, int(headers["content-length"])


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses the next gzip member incrementally as it is read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        inflater, decompressed = self._inflater, b""
        while not decompressed and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._source.read(len(buffer))
            try:
                decompressed = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"a record cannot be inflated: {error}"
                ) from error
            if inflater.eof:
                self._source.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise CorruptArchiveError("a record is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
