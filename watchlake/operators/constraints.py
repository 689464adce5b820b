"""Unique and foreign key constraints, validated by query since file storage can't enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from watchlake.functions.text import literal
from watchlake.operators.frames import exprs, union_all
from watchlake.operators.joins import null_safe_join


class ConstraintViolationError(RuntimeError):
    """Raised when a unique key is duplicated or a foreign key references a missing parent row."""


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their `row_count`."""
    return (
        rows.groupBy(*key).agg(*exprs("count(*) AS row_count")).filter("row_count > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct child keys that are missing from the parent.

    Keys whose first column is null reference no parent and are ignored.
    """
    child_keys_df = child_df.filter(f"{key[0]} IS NOT NULL").select(*key).distinct()
    return null_safe_join(child_keys_df, parent_df.select(*key), key, "left_anti")


def summarize_foreign_key(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return one row counting child rows, null keys, orphan rows and distinct missing keys."""
    key_counts_df = child_df.selectExpr(f"{column} AS link").groupBy("link").count()
    parent_keys_df = parent_df.selectExpr(
        f"{parent_column} AS link", "true AS found"
    ).distinct()
    is_orphan = "link IS NOT NULL AND found IS NULL"
    return key_counts_df.join(parent_keys_df, "link", "left").selectExpr(
        "coalesce(sum(count), 0) AS child_rows",
        "coalesce(sum(count) FILTER (WHERE link IS NULL), 0) AS null_rows",
        f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS missing_keys",
    )


def require_unique(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `ConstraintViolationError` if any key is duplicated."""
    _require_no_violations(
        {f"{table_name} repeats keys": find_duplicate_keys(rows, key)}
    )


def require_foreign_keys(
    child_df: DataFrame,
    parents: Mapping[str, tuple[DataFrame, Sequence[str]]],
    table_name: str,
) -> None:
    """Raise `ConstraintViolationError` if any foreign key is missing from its parent table.

    `parents` maps each parent table's name to its DataFrame and key columns.
    """
    _require_no_violations(
        {
            f"{table_name} has keys that {name} lacks": find_orphan_keys(
                child_df, parent_df, key
            )
            for name, (parent_df, key) in parents.items()
        }
    )


def _require_no_violations(violations_by_message: Mapping[str, DataFrame]) -> None:
    if not violations_by_message:
        return
    violations_df = union_all(
        df.selectExpr(
            f"{literal(message)} AS problem", "to_json(struct(*)) AS offender"
        )
        for message, df in violations_by_message.items()
    )
    summary = (
        violations_df.groupBy("problem")
        .agg(*exprs("count(*)", "min(offender)"))
        .collect()
    )
    if summary:
        raise ConstraintViolationError(
            "; ".join(
                f"{message}: {count}, such as {sample}"
                for message, count, sample in summary
            )
        )
