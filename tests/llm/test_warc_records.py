"""HTTP bodies are either fully decoded or left unchanged, with headers that match the result.

All bodies, including the corrupt ones, are synthetic.
"""

from __future__ import annotations

import gzip
import tracemalloc
import zlib

import pytest

from watchlake.llm.warc_records import decode_http_body

PAGE = b"<p>Some words.</p>" * 50


@pytest.mark.parametrize(
    "encoding, body",
    [
        ("gzip", gzip.compress(PAGE)),
        ("X-Gzip", gzip.compress(PAGE)),
        ("gzip", gzip.compress(PAGE[:99]) + gzip.compress(PAGE[99:])),
        ("deflate", zlib.compress(PAGE)),
        ("deflate", zlib.compress(PAGE, wbits=-15)),
    ],
    ids=["gzip", "old name", "two members", "deflate", "bare deflate"],
)
def test_compressed_body_is_fully_decoded(encoding, body):
    headers = {"content-encoding": encoding}
    assert decode_http_body(body, headers) == PAGE
    assert headers == {"content-length": str(len(PAGE))}


@pytest.mark.parametrize(
    "end", [b"0\r\n\r\n", b"0\r\n", b"0\r\nExpires: never\r\n\r\n"]
)
def test_chunked_body_is_reassembled(end):
    headers = {"transfer-encoding": "chunked"}
    assert (
        decode_http_body(b"2;note\r\nab\r\n3\r\nc\r\n\r\n" + end, headers) == b"abc\r\n"
    )
    assert headers == {}


@pytest.mark.parametrize(
    "name, value, body",
    [
        ("content-encoding", "gzip", PAGE),
        ("content-encoding", "gzip", gzip.compress(PAGE)[:-9]),
        ("content-encoding", "deflate", zlib.compress(PAGE) + b"and more"),
        ("transfer-encoding", "chunked", b"0\nresults were found"),
        ("transfer-encoding", "chunked", b"1\nfirst of all\n0\n"),
    ],
    ids=["plain", "cut short", "with a tail", "starts with a zero", "wrong chunk size"],
)
def test_undecodable_body_is_returned_unchanged(name, value, body):
    headers = {name: value}
    assert (decode_http_body(body, headers), headers) == (body, {name: value})


@pytest.mark.parametrize("compress", [gzip.compress, zlib.compress])
def test_decompression_bomb_stays_compressed_with_bounded_memory(compress, monkeypatch):
    monkeypatch.setattr("watchlake.llm.warc_records.MOST_INFLATED_BYTES", 1 << 20)
    bomb = compress(bytes(32 << 20))
    headers = {"content-encoding": "gzip"}
    tracemalloc.start()
    body = decode_http_body(bomb, headers)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (body, headers) == (
        bomb,
        {"content-encoding": "gzip"},
    ) and peak_bytes < 8 << 20
