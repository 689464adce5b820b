"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8

# Required for correct results.
REQUIRED_SETTINGS = {
    # All days and hours are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Don't treat JSON with duplicate keys as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Unlike the default encoding, this has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort, and a possible spill, when a task writes to only a few date partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}

# Parquet writer options: plain for external tools, compact for files only this library reads.
# Parquet v2 delta-encodes increasing IDs and timestamps.
PLAIN_PARQUET = {"compression": "zstd"}
COMPACT_PARQUET = {**PLAIN_PARQUET, "parquet.writer.version": "v2"}

# These can be set only at session startup.
STARTUP_SETTINGS = {
    "spark.app.name": "watchlake",
    # Capturing the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any preferred settings that are not already set."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a configured session; master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that small jobs don't leave the cluster idle.

    Results are returned in submission order. If a job fails, its exception is raised after the
    remaining jobs finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
