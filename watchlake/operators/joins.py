"""Equi-joins on skewed or nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.frames import optimizer_barrier
from watchlake.operators.sieve import with_bitmap_match


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table already grouped or joined on the same key.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle. The lookup table is already partitioned and would skip its shuffle, so its partitioning
    is hidden from the optimizer. Spark still broadcasts it if runtime statistics show it is small.
    """
    return df.join(optimizer_barrier(lookup_df, key), list(key), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*right_aliases.values())


def semi_join_any(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Return rows where any named column has a match in its lookup table, in a single pass.

    Each column must have the same type in `df` and in its lookup table. Bitmap prefilters drop
    definite non-matches before the joins, so a few new values don't shuffle the full history.
    """
    flagged_df = df
    for column, lookup_df in lookups.items():
        slot = f"xxhash64({column})"
        flagged_df = with_bitmap_match(
            flagged_df, slot, lookup_df.selectExpr(slot), f"_near_{column}"
        )
    flagged_df = flagged_df.filter(
        " OR ".join(f"_near_{column}" for column in lookups)
    ).select(df.columns)
    for column, lookup_df in lookups.items():
        match_flags = (
            lookup_df.select(column)
            .distinct()
            .selectExpr(column, f"true AS _names_{column}")
        )
        flagged_df = skew_join(flagged_df, match_flags, [column], "left")
    return flagged_df.filter(
        " OR ".join(f"_names_{column}" for column in lookups)
    ).select(df.columns)
