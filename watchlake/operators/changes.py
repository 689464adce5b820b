"""Change data capture (CDC) from an edit feed or a pair of snapshots.

Both operators describe a change with `operation_type` and the structs `old_row` and `new_row` (the
before and after images). Each struct is null when the row doesn't exist in that state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchlake.operators.joins import skew_join
from watchlake.operators.ordering import with_range_slices, with_previous

EDIT_ORDER = ("changed_at", "edit_id")


def replay_edits(
    initial_df: DataFrame, edits_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replay edits in `EDIT_ORDER`, adding `applied`, `old_row` and `new_row` to each.

    An INSERT applies only if the row is absent, and an UPDATE or DELETE only if it exists. No other
    operation applies. `initial_df` must be unique on `key`, and `edits_df` on `edit_id`.

    There is no need to iterate over a key's edits. Whether or not it was applied, an INSERT leaves
    the row present and a DELETE leaves it absent, so the most recent INSERT or DELETE before an
    edit determines whether the row exists.
    """
    row_expr = f"struct({', '.join(value_cols)})"
    joined_df = skew_join(
        edits_df, initial_df.selectExpr(key, f"{row_expr} AS _start"), [key], "left"
    )
    sliced_df = with_range_slices(joined_df, [key, *EDIT_ORDER])

    exists_after = (
        "CASE operation_type WHEN 'INSERT' THEN true WHEN 'DELETE' THEN false END"
    )
    flagged_df = with_previous(
        sliced_df, key, EDIT_ORDER, exists_after, "_present"
    ).selectExpr(
        "*",
        """IF(coalesce(_present, _start IS NOT NULL),
              operation_type IN ('UPDATE', 'DELETE'),
              operation_type = 'INSERT') IS TRUE AS applied""",
    )

    new_row_expr = f"IF(applied AND operation_type != 'DELETE', {row_expr}, NULL)"
    after_image_expr = f"IF(applied, named_struct('image', {new_row_expr}), NULL)"
    return with_previous(
        flagged_df, key, EDIT_ORDER, after_image_expr, "_before"
    ).selectExpr(
        *edits_df.columns,
        "applied",
        "IF(applied, IF(_before IS NULL, _start, _before.image), NULL) AS old_row",
        f"{new_row_expr} AS new_row",
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one INSERT, UPDATE or DELETE per changed key, using null-safe value comparison."""
    row_expr = f"struct({', '.join(value_cols)})"
    return (
        old_df.selectExpr(key, f"{row_expr} AS old_row")
        .join(new_df.selectExpr(key, f"{row_expr} AS new_row"), key, "full")
        .filter("NOT old_row <=> new_row")
        .selectExpr(
            key,
            """CASE WHEN old_row IS NULL THEN 'INSERT'
                    WHEN new_row IS NULL THEN 'DELETE'
                    ELSE 'UPDATE' END AS operation_type""",
            "old_row",
            "new_row",
        )
    )
