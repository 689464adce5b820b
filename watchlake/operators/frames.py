"""Small helpers for composing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.functions.text import literal

# Minimum on-disk bytes per task, and the bytes-per-core threshold for skipping repartitioning.
MIN_TASK_BYTES = 256 * 1024
BUSY_CORE_BYTES = 16 * 1024 * 1024


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `agg` and `groupBy`."""
    return [F.expr(expression) for expression in expressions]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name in `label_col` and its `row_count`."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", "count(*) AS row_count")
        for name, df in tables.items()
    )


def optimizer_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hide the lineage of `columns` from the optimizer without changing the data.

    Predicate pushdown inlines a column's expression into every filter, which repeats expensive
    parsing. Spark never optimizes through generator output, so a one-row `inline` prevents this.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def compute_once(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add SQL-derived columns that are evaluated once per row, however often they are used."""
    derived_df = rows.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    return optimizer_barrier(derived_df, list(columns))


def with_reusable_shuffle(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a shuffle that all branches of a query plan reuse instead of recomputing the input.

    Spark reuses an exchange only between branches that need the same rows and columns. Packing
    columns behind a generator, as in `optimizer_barrier`, guarantees this. The `by` columns stay
    visible, so joining or grouping on them needs no extra shuffle. A branch must apply
    `optimizer_barrier` to those columns before filtering on them.
    """
    payload_sql = ", ".join(name for name in rows.columns if name not in by) or "true"
    packed_df = rows.selectExpr(*by, f"array(struct({payload_sql})) AS packed")
    shuffled_df = packed_df.repartition(*(by or ["packed"]))
    return shuffled_df.selectExpr(*by, "inline(packed)").select(rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_if_small(rows: DataFrame, unique_col: str) -> DataFrame:
    """Repartition by a unique column if the scan would leave most cores idle.

    A scan can't split a Parquet row group, so expensive work on a small batch would run in one or
    two tasks. Large inputs, inputs of unknown size and streams are never shuffled.
    """
    if rows.isStreaming:
        return rows
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size // MIN_TASK_BYTES)
    return (
        rows.repartition(tasks, unique_col)
        if tasks > 3 and size < cores * BUSY_CORE_BYTES
        else rows
    )


def first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order`. Tied rows must be identical.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    agg_exprs = [
        f"min_by({name}, {order}) AS {name}" for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*exprs(*agg_exprs)).selectExpr(*rows.columns)
