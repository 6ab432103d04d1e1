"""Read the WARC records that start in a byte range of an archive with one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"

_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n(.*?)\r\n\r\n", re.DOTALL)
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_MAX_HEADER_BYTES = 16 << 20
# Maximum size of a stored (uncompressed) deflate block, after which a new block header follows.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 8 << 10


class CorruptArchiveError(ValueError):
    """Raised when the data is not a valid gzip member containing one WARC record."""


class WarcRecord(NamedTuple):
    """A gzip member's offset and length, header fields (by lowercase name) and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def iter_records_in_range(
    stream: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in [start, end). The last one may extend past `end`."""
    offset = _find_first_record_offset(stream, file_size, start, end) if start else 0
    if offset is None:
        return
    while offset < end:
        record = _decode_record(stream, offset)
        if record is None:
            raise CorruptArchiveError(f"no whole record at byte {offset}")
        yield record
        offset += record.length
    # The next split's reader would silently skip corruption near its start, along with the records
    # before it, so check for that here.
    if not _starts_record_chain(stream, file_size, offset):
        raise CorruptArchiveError(f"a damaged record at or soon after byte {offset}")


def _find_first_record_offset(
    stream: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    for window_start in range(start, end, _READ_BYTES):
        stream.seek(window_start)
        window = stream.read(min(_READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1)
        for magic in re.finditer(GZIP_MAGIC, window):
            if _starts_record_chain(stream, file_size, window_start + magic.start()):
                return window_start + magic.start()
    return None


def _starts_record_chain(stream: BinaryIO, file_size: int, offset: int) -> bool:
    """Check that contiguous valid records run from `offset` to EOF or beyond one stored block.

    A payload may itself be an archive whose members are stored verbatim and decode successfully.
    Such false positives cannot span more than one stored block or reach the end of the file.
    """
    lookahead_end = min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < lookahead_end:
        record = _decode_record(stream, offset)
        if record is None:
            return False
        offset += record.length
    return True


def _decode_record(stream: BinaryIO, offset: int) -> WarcRecord | None:
    """Decode the record at `offset`.

    Return None if its gzip header, WARC header, length or checksum is invalid.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    block_start = None
    expected_size = _MAX_HEADER_BYTES
    while not decompressor.eof:
        compressed = stream.read(_READ_BYTES)
        if (
            not compressed
            or len(content) > expected_size
            or not b"WARC/".startswith(content[:5])
        ):
            return None
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if block_start is None and (header := _HEADER_PATTERN.match(content)):
            block_start = header.end()
            fields = _parse_header_fields(header[1])
            if not fields.get("content-length", "").isdecimal():
                return None
            expected_size = (
                block_start + int(fields["content-length"]) + len(RECORD_END)
            )
    if block_start is None or len(content) != expected_size:
        return None
    length = stream.tell() - len(decompressor.unused_data) - offset
    return WarcRecord(
        offset, length, fields, bytes(content[block_start : -len(RECORD_END)])
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in split_lines}
