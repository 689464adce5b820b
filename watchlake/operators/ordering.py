"""Order-dependent operations that stay parallel under key skew.

A window partitioned by key sends all rows for that key to one task. These operators instead
range-partition the table into evenly sized slices, so a hot key spans many. Windows run within
each slice, and a one-row summary per slice carries their state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.scratch import materialize


def with_range_slices(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add a `_slice` id, non-decreasing in `order`, with at most one slice per shuffle partition.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = df.repartitionByRange(*order).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    return materialize(partitioned_df, "slices")


def with_previous(
    sliced_df: DataFrame, key: str, order: Sequence[str], value_sql: str, name: str
) -> DataFrame:
    """Add column `name` with the last non-null `value_sql` from preceding rows with the same key.

    The input must come from `with_range_slices`, ordered by `key` and then by `order`. The key
    must not be null.
    """
    df = sliced_df.selectExpr("*", f"{value_sql} AS _value")
    previous_in_slice = f"""last(_value, true) OVER (
        PARTITION BY _slice, {key} ORDER BY {", ".join(order)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        df.join(
            F.broadcast(_slice_carry_values(df, key, order)), ["_slice", key], "left"
        )
        .selectExpr("*", f"coalesce({previous_in_slice}, _carried) AS {name}")
        .drop("_value", "_carried")
    )


def _slice_carry_values(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return one row per slice with its first key's last non-null value from earlier slices."""
    sort_key = f"IF(_value IS NULL, NULL, struct({key}, {', '.join(order)}))"
    boundaries = df.groupBy("_slice").agg(
        *exprs(
            f"min({key}) AS head", f"max_by(struct({key}, _value), {sort_key}) AS tail"
        )
    )
    unpivot_sql = f"stack(2, true, tail.{key}, tail._value, false, head, NULL)"
    forward_fill_sql = (
        f"last(_value, true) OVER (PARTITION BY {key} ORDER BY _slice, is_tail)"
    )
    return (
        boundaries.selectExpr("_slice", f"{unpivot_sql} AS (is_tail, {key}, _value)")
        .selectExpr("_slice", key, "is_tail", f"{forward_fill_sql} AS _carried")
        .filter("NOT is_tail")
        .drop("is_tail")
    )


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    *,
    at: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add struct column `name` with the key's latest change at or before `at`, or null if none.

    `order` lists the change timestamp followed by any tie-breakers. The struct holds the remaining
    columns of `changes`. Only rows between their key's first and last change are sorted together
    with the changes; all others are resolved by a lookup.
    """
    time_col, *tie_breakers = order
    change_struct = (
        f"struct({', '.join(c for c in changes.columns if c not in (key, *order))})"
    )
    change_bounds = changes.groupBy(key).agg(
        *exprs(
            f"min({time_col}) AS _earliest",
            f"max({time_col}) AS _latest",
            f"max_by({change_struct}, struct({', '.join(order)})) AS _final",
        )
    )
    joined_df = skew_join(df, change_bounds, [key], "left").selectExpr(
        *df.columns,
        f"IF({at} >= _latest, _final, NULL) AS {name}",
        f"({at} >= _earliest AND {at} < _latest) IS TRUE AS _between",
    )
    joined_df = materialize(joined_df, "as_of")

    unresolved_df = joined_df.filter("_between").selectExpr(
        *df.columns, f"{at} AS _time", "true AS _is_row"
    )
    change_events = changes.selectExpr(
        key,
        f"{time_col} AS _time",
        "false AS _is_row",
        *tie_breakers,
        f"{change_struct} AS _change",
    )
    sort_cols = ["_time", "_is_row", *tie_breakers]
    timeline = with_range_slices(
        unresolved_df.unionByName(change_events, allowMissingColumns=True),
        [key, *sort_cols],
    )
    filled_df = with_previous(timeline, key, sort_cols, "_change", name).filter(
        "_is_row"
    )
    resolved_df = joined_df.filter("NOT _between")
    return resolved_df.select(*df.columns, name).union(
        filled_df.select(*df.columns, name)
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order` without a single-partition sort."""
    sliced_df = with_range_slices(df, order)
    # One row per slice keeps both the unpartitioned window and the broadcast small.
    offsets = (
        sliced_df.groupBy("_slice")
        .count()
        .selectExpr(
            "_slice", "sum(count) OVER (ORDER BY _slice) - count AS _rows_before"
        )
    )
    slice_row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return (
        sliced_df.withColumn("_place", slice_row_number)
        .join(F.broadcast(offsets), "_slice")
        .selectExpr(f"_rows_before + _place + {first - 1} AS {name}", *df.columns)
    )
