"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake.files import Folder
from watchlake.sources.inputs import INPUTS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_input_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUTS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(create_input_table(name, rows))


def write_inputs(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUTS:
        pq.write_table(
            create_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Write a new Parquet file to a stream's landing folder."""
    (folder / name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_input_table(name, rows), folder / name / f"{uuid4().hex}.parquet"
    )


def evaluate_expressions(
    spark: SparkSession, texts: Sequence[str | None], *exprs: str
) -> list[tuple]:
    """Evaluate SQL expressions over a `text` column and return one tuple per input text."""
    df = create_df(spark, "text string", [(text,) for text in texts]).selectExpr(*exprs)
    return [tuple(row) for row in df.collect()]


def run_duckdb(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_normalized_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows, with timestamps as epoch microseconds to avoid time zone differences."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert rows match in any order: floats to 12 significant digits, other values exactly."""
    actual_rows = collect_normalized_rows(actual)
    expected_rows = collect_normalized_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after a table's files are written but before they are committed."""
    original_create = Folder.create

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise ConnectionError("stopped on purpose")
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "create", create_or_fail)
        yield
