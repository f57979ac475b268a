"""Locate the WARC records in a byte range of a file with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Deflate copies incompressible bytes verbatim, in blocks of at most this size.
_STORED_BLOCK_BYTES = 65_535
_WINDOW_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 14
_VERSION_PREFIX = b"WARC/"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Member(NamedTuple):
    """The byte range from `start` to `end`: a record, or corrupt data if `headers` is None."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


class Archive:
    """Random-access reader for the gzip members of one WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._window, self._window_start = b"", 0

    def owned(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records that start in the range, and any corrupt data directly after them."""
        offset = self._entry(start, end)
        is_owned = start == 0
        while offset < self._size and (offset < end or is_owned):
            member = self._member_at(offset)
            if member is None:
                member = Member(offset, self._next_start(offset + 1, self._size))
            else:
                is_owned = start <= offset < end
            if is_owned:
                yield member
            offset = member.end

    def _entry(self, start: int, end: int) -> int:
        """Find a sync point: an offset from which a scan sees the same records as a full scan.

        This is almost always the first valid member in the range. If that member cannot be
        confirmed as a top-level record, the search restarts with a doubling lookback.
        """
        lookback = 0
        while lookback < start:
            offset = self._next_start(start - lookback, end)
            if offset >= end or self._is_outermost(offset):
                return offset
            lookback = 2 * max(lookback, _STORED_BLOCK_BYTES)
        return 0

    def _is_outermost(self, start: int) -> bool:
        """Return whether the member at `start` is definitely not nested in another record.

        When a payload is itself an archive, deflate can store it verbatim, so its members look
        valid. A run of such members cannot exceed one stored block or reach the end of the file.
        """
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            member = self._member_at(offset)
            if member is None:
                return False
            offset = member.end
        return True

    def _next_start(self, offset: int, limit: int) -> int:
        """Return the start of the first valid member at or after `offset`, or `limit` if none."""
        while offset < limit and len(chunk := self._read(offset)) >= len(GZIP_MAGIC):
            magic_index = chunk.find(GZIP_MAGIC)
            if magic_index < 0:
                offset += len(chunk) - len(GZIP_MAGIC) + 1
            elif offset + magic_index < limit and self._member_at(offset + magic_index):
                return offset + magic_index
            else:
                offset += magic_index + 1
        return limit

    def _member_at(self, start: int) -> Member | None:
        """Parse the record at `start`, or return None if its headers, block or checksum are bad."""
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        offset = start
        headers = None
        block_start = 0
        block_end = 0
        while not inflater.eof:
            chunk = self._read(offset)
            offset += len(chunk)
            try:
                content += inflater.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            if headers is None and (header_end := content.find(BLANK_LINE)) >= 0:
                headers = parse_headers(content[:header_end])
                if not headers.get("content-length", "").isdecimal():
                    return None
                block_start = header_end + len(BLANK_LINE)
                block_end = block_start + int(headers["content-length"])
            if headers and content.startswith(BLANK_LINE + _VERSION_PREFIX, block_end):
                if start > 0:
                    return None
                raise ValueError(
                    "The archive cannot be split: its records share a gzip member"
                )
        if (
            headers is None
            or len(content) < block_end
            or content[block_end:].strip(b"\r\n")
        ):
            return None
        block = bytes(memoryview(content)[block_start:block_end])
        return Member(start, offset - len(inflater.unused_data), headers, block)

    def _read(self, offset: int) -> bytes:
        end = min(offset + _CHUNK_BYTES, self._size)
        if offset >= end:
            return b""
        if offset < self._window_start or end > self._window_start + len(self._window):
            self._window = self._file.read_at(
                min(_WINDOW_BYTES, self._size - offset), offset
            )
            self._window_start = offset
        return self._window[offset - self._window_start : end - self._window_start]


def parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse the fields after the first line, keyed by lowercase name. Repeats are comma-joined."""
    fields: dict[str, str] = {}
    for line in _FOLDED_LINE.sub(" ", header_block.decode("utf-8", "replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
