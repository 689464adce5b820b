"""Row count reconciliation: every input row is either loaded or dropped for a named reason."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchlake.functions.text import folded
from watchlake.model import Model
from watchlake.operators.frames import exprs, union_all
from watchlake.operators.joins import skew_join
from watchlake.silver import accounts
from watchlake.silver.advertising import IMPRESSION_DAY
from watchlake.silver.playback import SESSION_DAY
from watchlake.silver.screens import VALIDATORS
from watchlake.sources.inputs import serial_id_column


def list_validation_failures(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Explode the quarantined rows of each raw table into one row per validation failure."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{serial_id_column(name)} AS raw_row_id",
            "inline(faults)",
        )
        for name, df in rejected.items()
    )


def count_row_outcomes(model: Model) -> DataFrame:
    """Count input rows per load and outcome. A dropped row counts only under its first reason."""
    labelled = {
        name: validator.labelled(model[name]) for name, validator in VALIDATORS.items()
    }
    users = model["users"].selectExpr("source_user_id AS user_id")
    content = model["content"].selectExpr("source_content_id AS content_id")
    dim_date = model["dim_date"]
    sessions, impressions = model.together("streaming_sessions", "ad_impressions")
    session_outcomes = _calendar_outcomes(sessions, SESSION_DAY, dim_date)
    impression_outcomes = _calendar_outcomes(impressions, IMPRESSION_DAY, dim_date)
    logs_by_content = (
        _with_match_flag(labelled["raw_streaming_logs"], users)
        .groupBy("screened_out", "user_id_known", "content_id")
        .count()
    )
    outcomes_by_load = {
        "users": _registration_outcomes(labelled["user_registrations"]),
        "content": _outcomes(labelled["raw_catalog_data"]),
        "sessions": _outcomes(
            _with_match_flag(logs_by_content, content),
            weight="count",
            unknown_user="user_id_known IS NULL",
            unknown_content="content_id_known IS NULL",
        ),
        "subscriptions": _outcomes(
            _with_match_flag(labelled["raw_subscription_data"], users),
            unknown_user="user_id_known IS NULL",
            unknown_plan=f"{accounts.known_plan('plan_type')} IS NULL",
        ),
        "ad_impressions": _outcomes(labelled["raw_ad_impressions"]),
        "fact_user_activity": session_outcomes,
        "fact_content_popularity": session_outcomes,
        "fact_ad_performance": impression_outcomes,
    }
    return union_all(
        counts.selectExpr(f"'{name}' AS load_name", "*")
        for name, counts in outcomes_by_load.items()
    )


def _with_match_flag(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Flag the rows that have a match in the single-column `lookup_df`, without join fan-out."""
    (join_key,) = lookup_df.columns
    match_flags = lookup_df.distinct().selectExpr(join_key, f"true AS {join_key}_known")
    return skew_join(df, match_flags, [join_key], "left")


def _outcomes(
    labelled_df: DataFrame, weight: str = "1", **drop_conditions: str
) -> DataFrame:
    reasons = [
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in drop_conditions.items()
    ]
    outcome = f"coalesce({', '.join(['screened_out', *reasons])}, 'loaded') AS outcome"
    return labelled_df.groupBy(*exprs(outcome)).agg(
        *exprs(f"sum({weight}) AS row_count")
    )


def _registration_outcomes(labelled_df: DataFrame) -> DataFrame:
    """Count registration outcomes. Among valid rows, one per email loads; the rest are duplicates."""
    counts = labelled_df.groupBy("screened_out").agg(
        *exprs(
            "count(*) AS registrations",
            f"count(DISTINCT IF(screened_out IS NULL, {folded('email')}, NULL)) AS winners",
        )
    )
    return counts.selectExpr("""stack(2, 'loaded', winners,
                    coalesce(screened_out, 'duplicate_email'), registrations - winners)
           AS (outcome, row_count)""").filter("row_count > 0")


def _calendar_outcomes(
    events: DataFrame, date_expr: str, dim_date: DataFrame
) -> DataFrame:
    daily_counts = (
        events.selectExpr(f"{date_expr} AS full_date").groupBy("full_date").count()
    )
    return (
        _with_match_flag(daily_counts, dim_date.select("full_date"))
        .groupBy(*exprs("IF(full_date_known, 'loaded', 'outside_calendar') AS outcome"))
        .agg(*exprs("sum(count) AS row_count"))
    )
