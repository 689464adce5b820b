"""Read and write individual WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

# Guard against decompression bombs: a few crawled megabytes can expand to gigabytes, so a body
# that would exceed this size stays compressed.
MOST_INFLATED_BYTES = 128 << 20

_MAX_LINE_BYTES = 1 << 26
_SKIP_CHUNK_BYTES = 1 << 20
_CONTROL_CHAR_RE = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_STATUS_RE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HTTP_TRAILERS_RE = re.compile(rb"(?:[\w-]++:.*+\n?)*+\s*+")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or has invalid data where a record should begin."""


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers keyed by lowercase name, or None at EOF.

    The record's content block is left unread.
    """
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return None
    headers = _read_header_fields(stream) if version.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError(f"no record with a length begins at {version[:40]!r}")
    return headers


def read_http_head(block: bytes) -> tuple[int | None, dict[str, str] | None, bytes]:
    """Return an HTTP response's status, headers and body, or `(None, None, block)` if not HTTP."""
    status_match = _HTTP_STATUS_RE.match(block)
    if not status_match:
        return None, None, block
    stream = io.BytesIO(block)
    stream.readline()
    return int(status_match[1]), _read_header_fields(stream), stream.read()


def read_block(stream: BinaryIO, length: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise CorruptArchiveError("the last record is cut short")
    return block


def skip_block(stream: BinaryIO, length: int) -> None:
    """Seek past a block, or discard it in chunks if the stream is non-seekable (compressed)."""
    if length and stream.seekable():
        stream.seek(length - 1, io.SEEK_CUR)
        length = 1
    for offset in range(0, length, _SKIP_CHUNK_BYTES):
        read_block(stream, min(_SKIP_CHUNK_BYTES, length - offset))


def decode_http_body(body: bytes, http_headers: dict[str, str]) -> bytes:
    """Decode chunked, gzip and deflate encodings, removing each decoded one from `http_headers`.

    Crawlers often store an already decoded body with its original headers, so a body that can't be
    fully decoded is left unchanged. The same applies if it would exceed `MOST_INFLATED_BYTES`.
    """
    with suppress(ValueError):
        if http_headers.get("transfer-encoding", "").lower() == "chunked":
            body = _decode_chunked(body)
            del http_headers["transfer-encoding"]
    with suppress(ValueError, EOFError, zlib.error, gzip.BadGzipFile):
        if http_headers.get("content-encoding", "").lower() in (
            "gzip",
            "x-gzip",
            "deflate",
        ):
            body = _decompress(body)
            del http_headers["content-encoding"]
            http_headers["content-length"] = str(len(body))
    return body


def serialize_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    header_bytes = serialize_headers(
        "WARC/1.1", [*headers, ("Content-Length", str(len(block)))]
    )
    return header_bytes + block + b"\r\n\r\n"


def serialize_headers(
    first_line: str, headers: Iterable[tuple[str, str | None]]
) -> bytes:
    """Serialize non-null headers, percent-encoding control characters to prevent CRLF injection."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    escaped_lines = [
        _CONTROL_CHAR_RE.sub(lambda match: quote(match[0]), line) for line in lines
    ]
    return "\r\n".join([*escaped_lines, "", ""]).encode()


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(abs(size), len(body))))
        if len(chunks[-1]) != size or stream.readline().strip():
            raise ValueError("a chunk doesn't have its stated size")
    if not _HTTP_TRAILERS_RE.fullmatch(stream.read()):
        raise ValueError("the body goes on after the last chunk")
    return b"".join(chunks)


def _decompress(body: bytes) -> bytes:
    """Decompress a gzip, zlib or raw deflate body.

    Servers mislabel these formats, so the format is detected from the first two bytes.
    """
    if body.startswith(b"\x1f\x8b"):
        decompressed = gzip.GzipFile(fileobj=io.BytesIO(body)).read(
            MOST_INFLATED_BYTES + 1
        )
        is_complete = True
    else:
        header = int.from_bytes(body[:2])
        has_zlib_header = header & 0x0F00 == 0x0800 and header % 31 == 0
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
        decompressed = decompressor.decompress(body, MOST_INFLATED_BYTES + 1)
        is_complete = decompressor.eof and not decompressor.unused_data.strip()
    if not is_complete or len(decompressed) > MOST_INFLATED_BYTES:
        raise ValueError("the body can't be inflated whole")
    return decompressed
