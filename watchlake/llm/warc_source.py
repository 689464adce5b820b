"""A Python data source that adds the `warc` format to Spark's reader and writer.

The reader parses each record's headers first and evaluates pushed-down predicates against them.
Content blocks of non-matching records are skipped without being parsed or decoded. Files are packed
into partitions by size. A file with an `.offsets` sidecar, as produced by the writer, is split at
those record offsets.

Files are opened through Arrow, so a path may be local or on HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import operator
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import responses
from itertools import pairwise
from os.path import abspath
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake.llm import warc_records as records
from watchlake.llm.workers import ship_library
from watchlake.operators.frames import optimizer_barrier

# Standard headers with a dedicated column. All others go in the `headers` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "warc_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = f"""{" string, ".join(HEADER_COLUMNS)} string,
    content_length bigint, file string, headers map<string, string>,
    http_status int, http_headers map<string, string>, payload binary"""

PARTITION_BYTES = 32 << 20
SPLIT_BYTES = 8 << 20
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2000
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")

_PUSHDOWN_COLUMNS = (*HEADER_COLUMNS, "content_length", "file")
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
}


def register(spark: SparkSession) -> None:
    """Register `format("warc")` with the session. Reload the source for each filtered query.

    Spark 4.1 retains the predicates last pushed down to a loaded Python source and applies them to
    every other use of that DataFrame. DataFrames returned by `read_warc` are not affected.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: str | Column = "true",
    payloads: bool = True,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read the records matching `where` from a file or directory, with the columns of `SCHEMA`.

    Header predicates in `where` are pushed down. Later filters are not, so the DataFrame is safe to
    reuse. Spark doesn't prune columns for Python sources, so pass `payloads=False` to skip all
    content blocks; the last three columns are then null. Missing headers are also null. An empty
    directory yields no rows, and a corrupt file fails the job with an error naming the file.
    """
    register(spark)
    df = spark.read.load(
        path, "warc", payloads=payloads, partitionBytes=partition_bytes
    )
    return optimizer_barrier(df.where(where), _PUSHDOWN_COLUMNS).select(df.columns)


def write_warc(
    df: DataFrame, path: str, compress: bool = True, split_bytes: int = SPLIT_BYTES
) -> None:
    """Append records to a directory, compressing each record individually by default.

    Only files from completed tasks become visible. Columns outside `SCHEMA` are ignored, and
    missing columns are treated as null. A null type defaults to `resource`, a null ID to a new
    UUID, a null date to the current time and a null payload to empty bytes.
    """
    register(df.sparkSession)
    df.write.save(path, "warc", "append", compress=compress, splitBytes=split_bytes)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        size = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, self._flag("payloads"), size)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only appended to; write to a new folder instead"
            )
        size = int(self.options.get("splitBytes", SPLIT_BYTES))
        return WarcWriter(self.options["path"], self._flag("compress"), size)

    def _flag(self, option: str) -> bool:
        return self.options.get(option, "true").lower() == "true"


class WarcReader(api.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, payloads: bool, partition_bytes: int
    ):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._payloads = payloads
        self._partition_bytes = partition_bytes
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Pack `(file, start, end)` byte ranges into input partitions by size."""
        range_groups, size = [[]], 0
        for file, start, end in _byte_ranges(self._path):
            if size and size + end - start > self._partition_bytes:
                range_groups.append([])
                size = 0
            range_groups[-1].append((file, start, end))
            size += end - start
        return list(map(api.InputPartition, range_groups))

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for byte_range in partition.value:
            for row in self._rows(*byte_range):
                rows.append(row)
                size += len(row.get("payload", b""))
                if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, file: str, start: int, end: int) -> Iterator[dict]:
        with _resolve_filesystem(self._path)[0].open_input_file(file) as raw:
            is_compressed = file.endswith(".gz")
            raw.seek(start)
            stream = io.BufferedReader(
                pa.CompressedInputStream(raw.get_stream(start, end - start), "gzip")
                if is_compressed
                else raw
            )
            try:
                while (headers := records.read_headers(stream)) and (
                    is_compressed or stream.tell() <= end
                ):
                    if row := self._row(file, headers, stream):
                        yield row
            except (records.CorruptArchiveError, OSError) as error:
                raise records.CorruptArchiveError(
                    f"Can't read {file}: {error}"
                ) from error

    def _row(
        self, file: str, headers: dict[str, str], stream: io.BufferedReader
    ) -> dict | None:
        length = int(headers.pop("content-length"))
        row = {
            column: headers.pop(name.lower(), None)
            for column, name in HEADER_COLUMNS.items()
        }
        row |= {"content_length": length, "file": file, "headers": headers}
        is_match = all(
            _evaluate_predicate(predicate, row) for predicate in self._predicates
        )
        if not (is_match and self._payloads):
            records.skip_block(stream, length)
            return row if is_match else None
        payload = records.read_block(stream, length)
        if (row["content_type"] or "").startswith("application/http"):
            row["http_status"], row["http_headers"], body = records.read_http_head(
                payload
            )
            payload = records.decode_http_body(body, row["http_headers"] or {})
        return row | {"payload": payload}


@dataclass
class StagedFile(api.WriterCommitMessage):
    """A task's uncommitted output file and its split offsets. Readers ignore it until commit."""

    name: str | None
    offsets: list[int]


class WarcWriter(api.DataSourceArrowWriter):
    def __init__(self, path: str, compress: bool, split_bytes: int):
        self._path = path
        self._compress = compress
        self._split_bytes = split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        rows = (
            row
            for batch in iterator
            for start in range(0, batch.num_rows, 100)
            for row in batch.slice(start, 100).to_pylist()
        )
        if (row := next(rows, None)) is None:
            return StagedFile(None, [])
        filesystem, folder = _resolve_filesystem(self._path)
        filesystem.create_dir(folder)
        name = f"{uuid4().hex}.warc{'.gz' * self._compress}"
        offsets = [0]
        size = 0
        with filesystem.open_output_stream(
            f"{folder}/{name}.open", None, 1 << 20
        ) as file:
            while row is not None:
                if size - offsets[-1] >= self._split_bytes:
                    offsets.append(size)
                record = _serialize_row(row)
                size += file.write(
                    zlib.compress(record, wbits=31) if self._compress else record
                )
                row = next(rows, None)
        return StagedFile(name, offsets)

    def commit(self, messages: list[StagedFile]) -> None:
        filesystem, folder = _resolve_filesystem(self._path)
        filesystem.create_dir(folder)
        for staged in filter(operator.attrgetter("name"), messages):
            if len(staged.offsets) > 1:
                with filesystem.open_output_stream(
                    f"{folder}/{staged.name}.offsets"
                ) as file:
                    file.write("\n".join(map(str, staged.offsets)).encode())
            filesystem.move(f"{folder}/{staged.name}.open", f"{folder}/{staged.name}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    local_path = re.sub("^file:(//)?", "", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), abspath(local_path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _byte_ranges(path: str) -> Iterator[tuple[str, int, int]]:
    filesystem, root = _resolve_filesystem(path)
    root_info = filesystem.get_file_info(root)
    entries = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    )
    sizes = {entry.path: entry.size for entry in entries if entry.is_file}
    for file in sorted(
        name for name in sizes if root_info.is_file or name.endswith(_SUFFIXES)
    ):
        split_offsets = {0, sizes[file]}
        if f"{file}.offsets" in sizes:
            with filesystem.open_input_stream(f"{file}.offsets") as offsets_file:
                split_offsets.update(map(int, offsets_file.read().split()))
        yield from ((file, *bounds) for bounds in pairwise(sorted(split_offsets)))


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, api.EqualNullSafe, api.IsNull, api.IsNotNull)
    )
    return is_supported and predicate.attribute[0] in _PUSHDOWN_COLUMNS


def _evaluate_predicate(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where comparing with null yields None."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _serialize_row(row: dict) -> bytes:
    values = {column: row.get(column) for column in HEADER_COLUMNS}
    values["record_type"] = values["record_type"] or "resource"
    values["record_id"] = values["record_id"] or f"<{uuid4().urn}>"
    values["warc_date"] = (
        values["warc_date"] or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    block = row.get("payload") or b""
    if status := row.get("http_status"):
        values["content_type"] = "application/http; msgtype=response"
        status_line = f"HTTP/1.1 {status} {responses.get(status, '')}"
        block = (
            records.serialize_headers(status_line, row.get("http_headers") or [])
            + block
        )
    standard_headers = [
        (HEADER_COLUMNS[column], value) for column, value in values.items()
    ]
    return records.serialize_record(
        [*standard_headers, *(row.get("headers") or [])], block
    )
