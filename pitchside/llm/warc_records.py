"""Read and write individual WARC records, uncompressed or as one gzip member per record.

Members written by this module store their length in a gzip extra field, which other tools ignore.
This lets a scan skip a record after decompressing only its headers.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with no timestamp or filename. Its only extra field, "WL", holds the member length.
_MEMBER_START = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"WL", 8)
)
_LENGTH_BYTES = 8
_COMPRESSION_LEVEL = 3
_HEADER_BUFFER = 1 << 10
_READ_BYTES = 1 << 14
_MAX_LINE_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record's file offset, headers keyed by lowercase name, and block if requested."""

    offset: int
    headers: Headers
    block: bytes | None


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting null headers and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header must not contain a line break")
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a standalone gzip member."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(record) + compressor.flush()
    trailer = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    length = len(_MEMBER_START) + _LENGTH_BYTES + len(compressed) + len(trailer)
    return b"".join(
        [_MEMBER_START, length.to_bytes(_LENGTH_BYTES, "little"), compressed, trailer]
    )


def scan_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], read_blocks: bool = True
) -> Iterator[Record]:
    """Yield the records in a seekable file whose headers match the predicate.

    Blocks of other records are never retained or decoded. The offset of a compressed record is
    that of its gzip member. Corrupt input raises `ValueError`.
    """
    offset = 0
    while prefix := file.read(len(_MEMBER_START) + _LENGTH_BYTES):
        file.seek(offset)
        if not prefix.startswith(_GZIP_MAGIC):
            yield from _iter_records(file, predicate, read_blocks, None)
            return
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BUFFER)
        if prefix.startswith(_MEMBER_START):
            headers = _read_headers(member)
            if headers and predicate(headers):
                yield Record(
                    offset,
                    headers,
                    _read_block(member, headers) if read_blocks else None,
                )
                if read_blocks:
                    # Read to the end of the member to verify its checksum.
                    member.read()
            file.seek(offset + int.from_bytes(prefix[len(_MEMBER_START) :], "little"))
        else:
            yield from _iter_records(member, predicate, read_blocks, offset)
        offset = file.tell()


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned just past the member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._state = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(_READ_BYTES)
            try:
                data = self._state.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"damaged gzip member: {error}") from error
            if self._state.eof:
                self._file.seek(-len(self._state.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _iter_records(
    stream: BinaryIO,
    predicate: Callable[[Headers], bool],
    read_blocks: bool,
    member_offset: int | None,
) -> Iterator[Record]:
    """Yield matching records from an uncompressed file or a gzip member with no length field."""
    while True:
        offset = stream.tell() if member_offset is None else member_offset
        headers = _read_headers(stream)
        if headers is None:
            return
        is_match = predicate(headers)
        block = _read_block(stream, headers) if is_match and read_blocks else None
        if block is None:
            _skip_bytes(stream, int(headers["content-length"]))
        for _ in range(2):
            stream.readline(2)
        if is_match:
            yield Record(offset, headers, block)


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at EOF. Repeated headers are comma-joined."""
    lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    headers: Headers = {}
    name = ""
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record has no valid Content-Length")
    return headers


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise ValueError("the file ends inside a WARC record")
    return block


def _skip_bytes(stream: BinaryIO, length: int) -> None:
    if stream.seekable():
        stream.seek(length, io.SEEK_CUR)
        return
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        length -= len(chunk)
