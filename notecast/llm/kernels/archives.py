"""Split ARC and WARC files into records using their declared lengths."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

# Record header patterns by ARC version. Old crawlers left spaces in URLs and content types, so
# fields are located relative to the date and to the end of the line.
_ARC_COMMON_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
ARC_HEADER_PATTERNS = {
    1: re.compile(rf"{_ARC_COMMON_FIELDS} ?(?<= )(?P<length>\d{{1,12}})", re.ASCII),
    2: re.compile(
        rf"{_ARC_COMMON_FIELDS} (?:\d{{1,3}}|-) \S+ \S+ \d+ \S+ (?P<length>\d{{1,12}})",
        re.ASCII,
    ),
}
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
PADDING_PATTERN = re.compile(rb"\0*")
INFLATE_CHUNK_BYTES = 1 << 14
READ_CHUNK_BYTES = 1 << 24
# Below 2 ** 24, so the last byte of a gzip member's trailing size field (ISIZE) is zero.
MAX_MEMBER_BYTES = (1 << 24) - 1


def _inflate(content: bytes) -> Iterator[bytes | None]:
    """Yield the decompressed bytes of gzip members, and one None per corrupt region.

    A member is buffered until its checksum is verified, unless it exceeds ``READ_CHUNK_BYTES`` or
    the file is truncated.
    """
    view = memoryview(content)
    start = 0
    was_corrupt = False
    while 0 <= start < len(content):
        decompressor = zlib.decompressobj(31)
        pos = start
        buffer = bytearray()
        with suppress(zlib.error):
            while pos < len(content) and not decompressor.eof:
                buffer += decompressor.decompress(view[pos : pos + INFLATE_CHUNK_BYTES])
                pos = min(pos + INFLATE_CHUNK_BYTES, len(content)) - len(
                    decompressor.unused_data
                )
                if (
                    decompressor.eof
                    or pos == len(content)
                    or len(buffer) > READ_CHUNK_BYTES
                ):
                    yield bytes(buffer)
                    buffer.clear()
        if not decompressor.eof and not was_corrupt:
            yield None
        was_corrupt = not decompressor.eof
        padding_end = PADDING_PATTERN.match(content, pos).end()
        start = content.find(GZIP_MAGIC, start + 1) if was_corrupt else padding_end


class _GzipMemberStream(io.RawIOBase):
    """A gzip stream that raises BadGzipFile on corrupt data and remains readable afterwards."""

    def __init__(self, content: bytes):
        self.pieces = (chunk for chunk in _inflate(content) if chunk != b"")
        self.piece, self.position = io.BytesIO(), 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def readinto(self, buffer) -> int:
        if not (bytes_read := self.piece.readinto(buffer)):
            if (chunk := next(self.pieces, b"")) is None:
                raise gzip.BadGzipFile
            self.piece = io.BytesIO(chunk)
            bytes_read = self.piece.readinto(buffer)
        self.position += bytes_read
        return bytes_read


def _open_archive(content: bytes) -> BinaryIO:
    is_gzip = content.startswith(GZIP_MAGIC[:2])
    return (
        io.BufferedReader(_GzipMemberStream(content))
        if is_gzip
        else io.BytesIO(content)
    )


def _read_chunked(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an invalid length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _split_http_block(block: bytes, is_http: bool) -> dict:
    """Split a block into its HTTP ``head`` (if any, including the blank line) and ``payload``."""
    payload_start = 0
    if is_http:
        header_end = HEADER_END_PATTERN.search(block)
        payload_start = header_end.end() if header_end else len(block)
    return {"head": block[:payload_start], "payload": block[payload_start:]}


def arc_records(content: bytes) -> Iterator[dict]:
    """Yield the captures of a plain or gzipped ARC file, each with its uncompressed ``offset``.

    Corrupt input yields a row with a ``fault``: "truncated" for an incomplete capture, "bad_header"
    for each region skipped to reach the next header line, and "bad_gzip" for each region skipped
    to reach the next valid gzip member.
    """
    stream = _open_archive(content)
    version = 1
    offset = 0
    resyncing = False
    while True:
        try:
            if not (line := stream.readline()):
                return
            text = line.decode(errors="replace").strip()
            is_file_header = text.startswith("filedesc:")
            header = ARC_HEADER_PATTERNS[1 if is_file_header else version].fullmatch(
                text
            )
            block = _read_chunked(stream, int(header["length"])) if header else b""
            if header and is_file_header:
                version = 2 if block.startswith(b"2 ") else 1
            elif header:
                fault = "truncated" if len(block) < int(header["length"]) else None
                parts = _split_http_block(block, block.startswith(b"HTTP/"))
                yield header.groupdict() | parts | {"offset": offset, "fault": fault}
            elif text and not resyncing:
                yield {"offset": offset, "fault": "bad_header"}
            resyncing = not header and (resyncing or bool(text))
            offset += len(line) + len(block)
        except gzip.BadGzipFile:
            yield {"offset": offset, "fault": "bad_gzip"}


def warc_records(content: bytes) -> Iterator[dict]:
    """Yield the records of a WARC file, with header ``fields`` keyed by lowercase name.

    Faults are reported as in ``arc_records``.
    """
    stream = _open_archive(content)
    offset = 0
    resyncing = False
    while True:
        try:
            if not (line := stream.readline()):
                return
            fields = {}
            while line.startswith(b"WARC/") and (field := stream.readline().strip()):
                name, _, value = field.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            if re.fullmatch(r"[0-9]{1,12}", length := fields.get("content-length", "")):
                block, resyncing = _read_chunked(stream, int(length)), False
                fault = "truncated" if len(block) < int(length) else None
                is_http = fields.get("content-type", "").startswith("application/http")
                parts = _split_http_block(block, is_http)
                yield parts | {"offset": offset, "fault": fault, "fields": fields}
            elif line.strip() and not resyncing:
                resyncing = True
                yield {"offset": offset, "fault": "bad_header"}
            offset = stream.tell()
        except gzip.BadGzipFile:
            yield {"offset": offset, "fault": "bad_gzip"}


def compress_gzip_members(record: bytes) -> bytes:
    """Compress ``record`` as one gzip member, or several if large. The last byte is always zero."""
    starts = range(0, max(len(record), 1), MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[start : start + MAX_MEMBER_BYTES], 1, wbits=31)
        for start in starts
    )
