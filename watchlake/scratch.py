"""Working folders on the storage that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from watchlake.files import Folder
from watchlake.session import COMPACT_PARQUET

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_block")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/watchlake/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage and survive executor loss."""
    path = scratch_folder(rows.sparkSession, label)
    materialized = write_and_reload(rows, path)
    if (created_folders := _scoped_folders.get(None)) is not None:
        created_folders.append(Folder(rows.sparkSession, path))
    return materialized


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back, without scheduling cleanup."""
    rows.write.options(**COMPACT_PARQUET).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created within this context.

    Intended for steps that persist their output elsewhere and repeat indefinitely, such as
    streaming micro-batches.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchlake-"))
    return sc.getCheckpointDir()
