"""Tests for WARC round trips, third-party files, predicate pushdown and partitioning.

All URLs and corrupt records are synthetic.
"""

from __future__ import annotations

import gzip

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from tests.llm.corpus import prose, run_reference_sql
from tests.support import assert_same_rows, create_df, collect_normalized_rows
from watchlake.llm import warc_records
from watchlake.llm.expected import ARCHIVED_PAGES_SQL
from watchlake.llm.queries import page_archive_round_trip
from watchlake.llm.tables import read_table
from watchlake.llm.warc_source import SCHEMA, WarcReader, WarcWriter, read_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(headers: str, block: bytes) -> bytes:
    header_text = f"WARC/1.0\r\n{headers}\r\ncontent-length: {len(block)}"
    return b"\r\n\r\n".join([header_text.encode(), block, b""])


_GZIPPED_PAYLOAD = gzip.compress(b"<p>hello</p>")
THIRD_PARTY_RECORDS = [
    record(
        "WARC-Type: warcinfo\r\nX-Note: folded\r\n  over lines\r\nX-Note: twice",
        b"a: b",
    ),
    record(
        "warc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
        "Content-Type: application/http; msgtype=response",
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (_GZIPPED_PAYLOAD[:5], len(_GZIPPED_PAYLOAD) - 5, _GZIPPED_PAYLOAD[5:]),
    ),
    record(
        "WARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/",
        b"\r\nWARC/1.0\r\n\0\xff",
    ),
]


@pytest.fixture
def reader(spark, tmp_path):
    def make_reader(payloads: bool = True, partition_bytes: int = 2**20) -> WarcReader:
        return WarcReader(
            str(tmp_path), StructType.fromDDL(SCHEMA), payloads, partition_bytes
        )

    return make_reader


def all_rows(reader: WarcReader) -> list[dict]:
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_and_decodes_third_party_file(reader, tmp_path, name, pack):
    (tmp_path / name).write_bytes(b"".join(map(pack, THIRD_PARTY_RECORDS)))
    info, response, resource = all_rows(reader())
    assert info["headers"] == [("x-note", "folded over lines, twice")]
    assert (response["http_status"], response["payload"]) == (404, b"<p>hello</p>")
    assert resource["payload"] == b"\r\nWARC/1.0\r\n\0\xff"
    assert [row["payload"] for row in all_rows(reader(payloads=False))] == [None] * 3


def test_header_predicate_pushdown_skips_decoding(reader, tmp_path, monkeypatch):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    monkeypatch.delattr(warc_records, "read_http_head")
    source = reader()
    payload_filter = api.IsNotNull(("payload",))
    header_filter = api.Not(api.EqualTo(("record_type",), "response"))
    assert list(source.pushFilters([header_filter, payload_filter])) == [payload_filter]
    assert [row["record_type"] for row in all_rows(source)] == ["warcinfo", "resource"]


@pytest.mark.parametrize("compress", [True, False])
def test_splits_at_record_boundaries_and_ignores_uncommitted_files(
    reader, tmp_path, compress
):
    payloads = [prose(n, 50).encode() for n in range(60)]
    batch = pa.record_batch({"payload": payloads})
    writer = WarcWriter(str(tmp_path), compress, split_bytes=2000)
    writer.write(iter([batch]))
    assert all_rows(reader()) == []
    writer.commit([writer.write(iter([batch])), writer.write(iter([]))])
    assert (
        len(reader().partitions()) == 1 < len(reader(partition_bytes=5000).partitions())
    )
    assert [
        row["payload"] for row in all_rows(reader(partition_bytes=5000))
    ] == payloads


@pytest.mark.parametrize("payloads", [True, False])
@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", THIRD_PARTY_RECORDS[1][:-20]),
        ("junk.warc", b"junk"),
        ("cut.warc.gz", _GZIPPED_PAYLOAD[:-9]),
    ],
    ids=["cut", "junk", "packed"],
)
def test_corrupt_archive_error_includes_file_name(
    reader, tmp_path, name, content, payloads
):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(warc_records.CorruptArchiveError, match=name):
        all_rows(reader(payloads))


@pytest.mark.parametrize(
    "condition, types",
    [
        (
            "record_type IN ('response', 'warcinfo') AND content_length > 4",
            ["response"],
        ),
        ("NOT target_uri LIKE 'http:%'", ["resource"]),
    ],
)
def test_spark_pushes_down_header_predicates(spark, tmp_path, condition, types):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records = read_warc(spark, str(tmp_path), condition).select("record_type")
    assert collect_normalized_rows(records) == list(zip(types))
    assert "Filter " not in records._jdf.queryExecution().executedPlan().toString()


def test_predicates_do_not_leak_between_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    df = read_warc(spark, str(tmp_path)).select("record_type")
    actual = df.filter("record_type = 'response'").union(df.filter("record_type > 's'"))
    assert collect_normalized_rows(actual) == [("response",), ("warcinfo",)]
    assert df.count() == 3


def test_pages_round_trip_with_revisits(spark, tmp_path, sample_dir):
    shared, small = "é" * 50, "x" * 99
    rows = [(-1, "http://a.example/", shared), (-9, None, shared), (-9, None, shared)]
    rows += [
        (-2, "", small),
        (-3, "u", small),
        (-4, "u", None),
        (-5, "u", ""),
        (None, "u", shared),
    ]
    rows += [(n, "u", "\r\n\r\nWARC/1.1\r\n\0😀" * 100_000) for n in (-6, -7)]
    pages = read_table(spark, sample_dir, "pages").union(
        create_df(spark, PAGES_SCHEMA, rows)
    )
    with_name_collisions = pages.selectExpr(
        "*", "1 AS digest", "1 AS payload", "1 AS record_type"
    )
    with_name_collisions.write.parquet(str(tmp_path / "pages.parquet"))
    actual = page_archive_round_trip(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_reference_sql(ARCHIVED_PAGES_SQL, pages=pages))
    assert collect_normalized_rows(
        actual.select(["page_id", "refers_to"]).drop_null()
    ) == [(-1, -9), (-6, -7)]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    create_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_archive_round_trip(spark, str(tmp_path)).collect() == []


def test_writer_prevents_header_injection(reader, tmp_path):
    writer = WarcWriter(str(tmp_path), True, 2000)
    batch = pa.record_batch({"target_uri": ["u\r\nWARC-Type: revisit"]})
    writer.commit([writer.write(iter([batch]))])
    (row,) = all_rows(reader())
    assert (row["record_type"], row["target_uri"]) == (
        "resource",
        "u%0D%0AWARC-Type: revisit",
    )
