"""Reports on audited changes, read from the JSON before and after images in the history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.ranking import top_n


def latest_user_changes(user_history: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest user changes with the user's name. Updates show the new and old names."""
    old_name = _json_field("old_data", "full_name")
    new_name = _json_field("new_data", "full_name")
    return top_n(
        user_history, [F.desc("changed_at"), F.desc("edit_id")], count
    ).selectExpr(
        "rank_no",
        "edit_id",
        "user_key",
        "operation_type",
        "changed_by",
        "changed_at",
        f"""CASE operation_type
            WHEN 'INSERT' THEN {new_name}
            WHEN 'DELETE' THEN {old_name}
            ELSE concat({new_name}, ' (antes: ', {old_name}, ')') END AS affected_user""",
    )


def recent_subscription_changes(
    subscription_history: DataFrame, as_of: date
) -> DataFrame:
    """Return subscription changes on or after the as-of date, with the previous and new status."""
    recent = subscription_history.filter(f"changed_at >= TIMESTAMP '{as_of}'")
    return recent.orderBy(F.desc("changed_at"), F.desc("edit_id")).selectExpr(
        "edit_id",
        "subscription_key",
        "operation_type",
        f"{_json_field('old_data', 'payment_status')} AS previous_status",
        f"{_json_field('new_data', 'payment_status')} AS new_status",
        "changed_by",
        "changed_at",
    )


def _json_field(json_column: str, field: str) -> str:
    return f"from_json({json_column}, '{field} STRING').{field}"
