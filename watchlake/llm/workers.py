"""Helpers for running Python text processing on executors in size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from watchlake.files import Folder
from watchlake.scratch import scratch_folder

# Intermediate arrays are several times larger than the text; at this size they fit in CPU cache.
SLICE_BYTES = 512 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def make_text_udf(
    spark: SparkSession, return_type: str, func: Callable[..., object]
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is a text column.

    `func` receives one Arrow array per argument, sliced to about `SLICE_BYTES` of whole texts. It
    must return a list or array with one value of the SQL type `return_type` per row.
    """
    ship_library(spark)
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(column[start:end] for column in columns)), arrow_type)
            for start, end in pairwise(_slice_boundaries(columns[0]))
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, sql_type)


def _slice_boundaries(texts: pa.Array) -> list[int]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
    )
    return sorted({0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)})


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it isn't installed."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    # Use a unique name: concurrent queries may each add the zip, and Spark rejects duplicate names.
    folder = Folder(spark, scratch_folder(spark, "library"))
    name = f"watchlake-{uuid4().hex}.zip"
    folder.create(name, content.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _shipped_contexts.add(spark.sparkContext)
