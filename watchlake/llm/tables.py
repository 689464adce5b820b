"""Helpers for reading corpus tables and passing their rows through operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.session import configure

MAX_BROADCAST_IDS = 4_000_000


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<input_dir>/<name>.parquet`."""
    return configure(spark).read.parquet(f"{input_dir}/{name}.parquet")


def packed(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions, and also select `columns`."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def distinct_doc_ids(materialized_df: DataFrame) -> DataFrame:
    """Return the distinct `doc_id`s of a materialized DataFrame for filtering documents.

    The IDs are counted eagerly. Sets of up to `MAX_BROADCAST_IDS` are broadcast to avoid shuffling
    document text; larger sets use a regular join.
    """
    ids = materialized_df.select("doc_id").distinct()
    count = ids.count()
    if count == 0:
        return ids.limit(0)
    return F.broadcast(ids) if count <= MAX_BROADCAST_IDS else ids


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
