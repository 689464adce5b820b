"""Export results as plain Parquet folders that any tool can read by path."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from watchlake.files import Folder
from watchlake.session import PLAIN_PARQUET, run_concurrently


def save_plain_parquet(
    spark: SparkSession, output_dir: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each result to `<output_dir>/<name>`, replacing previous output, and read it back.

    All results are staged first, so a failed write leaves previous output intact. Nothing is
    deleted: replaced folders are archived under `<output_dir>/_replaced`, which readers ignore.
    """
    output = Folder(spark, output_dir.rstrip("/"))
    run_id = uuid4().hex
    staging = Folder(spark, f"{output.path}/_drafts-{run_id}")
    write_jobs = [
        partial(df.write.options(**PLAIN_PARQUET).parquet, f"{staging.path}/{name}")
        for name, df in results.items()
    ]
    run_concurrently(spark, write_jobs)
    for name in results:
        if output.has(name):
            output.move(name, f"_replaced/{run_id}/{name}")
        output.move(f"_drafts-{run_id}/{name}", name)
    staging.remove()
    read_jobs = [
        partial(spark.read.parquet, f"{output.path}/{name}") for name in results
    ]
    return dict(zip(results, run_concurrently(spark, read_jobs)))
