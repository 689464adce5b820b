"""Ranking operators. Each adds a 1-based `rank_no` and requires an ordering with no ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators.ordering import with_global_row_number


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows. Each task keeps a local top `n`; only the final `n` are ranked."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("rank_no"), *other_cols).filter(
        f"rank_no <= {n}"
    )


def with_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global rank to every row."""
    return with_global_row_number(df, order, "rank_no").selectExpr(
        "CAST(rank_no AS INT)", *df.columns
    )
