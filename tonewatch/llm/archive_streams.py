"""Streaming readers that split ARC and WARC files into records by their declared lengths."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

from tonewatch.llm.storage import open_file

_BUFFER_BYTES = 1 << 20
_MAX_LINE_BYTES = 1 << 26
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
# In both ARC versions, a header line has a 14-digit date after the address and ends in the length.
_ARC_DATE_PATTERN = re.compile(rb" \d{8,14} ")
_ARC_LENGTH_PATTERN = re.compile(rb" (\d{1,15})\r?\n\Z")


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is in uncompressed bytes; ``problem`` flags unusable content."""

    offset: int
    version: int
    header: bytes
    content: bytes
    problem: str | None = None


def iter_arc_records(uri: str) -> Iterator[ArcRecord]:
    """Yield records from a plain or gzipped ARC file. Version blocks apply to subsequent records.

    Consecutive invalid header lines are reported once, and parsing resumes at the next header.
    """
    offset, version, is_resyncing = 0, 1, False
    with _open_decompressed(uri) as stream:
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                start, offset = offset, offset + len(line)
                header, length_match = line.rstrip(b"\r\n"), _ARC_LENGTH_PATTERN.search(
                    line[-20:]
                )
                if length_match and _ARC_DATE_PATTERN.search(line):
                    content = _read_up_to(stream, int(length_match[1]))
                    offset, is_resyncing = offset + len(content), False
                    if header.startswith(b"filedesc://") and content[:2] in (
                        b"1 ",
                        b"2 ",
                    ):
                        version = int(content[:1])
                    problem = (
                        "truncated" if len(content) < int(length_match[1]) else None
                    )
                    yield ArcRecord(start, version, header, content, problem)
                elif header and not is_resyncing:
                    is_resyncing = True
                    yield ArcRecord(start, version, b"", b"", "not a header")
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield ArcRecord(offset, version, b"", b"", "damaged compression")


def iter_warc_records(uri: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each WARC record's header fields and content block. Raise if the file is malformed."""
    with _open_decompressed(uri) as stream:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            fields = []
            while (field := stream.readline(_MAX_LINE_BYTES)).strip():
                fields.append(field)
            lengths = [
                int(f[15:]) for f in fields if f[:15].lower() == b"content-length:"
            ]
            if not line.startswith(b"WARC/") or not lengths:
                raise ValueError(f"{uri} holds something that is not a WARC record")
            block = _read_up_to(stream, lengths[0])
            if len(block) < lengths[0]:
                raise ValueError(f"{uri} ends inside a record")
            yield b"".join(fields), block


def split_http_response(content: bytes) -> tuple[bytes, bytes]:
    """Return (status line and headers, payload). The first part is empty for non-HTTP content."""
    match = _HTTP_HEADER_PATTERN.match(content)
    return (match[0], content[match.end() :]) if match else (b"", content)


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    with io.BufferedReader(open_file(uri), _BUFFER_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read in chunks so that a corrupt ``length`` cannot allocate more than the file contains."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
