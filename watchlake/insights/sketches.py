"""Daily viewer summaries that, unlike distinct counts, can be merged over longer periods.

Each contains a HyperLogLog sketch of at most 16 KB, regardless of the number of users. The standard
error is 0.8%, and estimates are nearly exact at low cardinality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.gold.facts import filter_to_calendar
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.silver.playback import SESSION_DAY

LOG2_REGISTERS = 14

_SUMMARY_AGGREGATES = (
    "count(*) AS sessions",
    f"hll_sketch_agg(user_key, {LOG2_REGISTERS}) AS viewers",
)
_VIEWER_ESTIMATE = "hll_sketch_estimate(hll_union_agg(viewers))"


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """Build a session count and viewer sketch for each day."""
    return sessions.groupBy(*exprs(f"{SESSION_DAY} AS day")).agg(
        *exprs(*_SUMMARY_AGGREGATES)
    )


def active_users(daily_summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into session counts and estimated users by day, week and month."""
    periods = """stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))
                 AS (period_type, period_start)"""
    return (
        daily_summaries.selectExpr(periods, "sessions", "viewers")
        .groupBy("period_type", "period_start")
        .agg(
            *exprs(
                "sum(sessions) AS total_sessions", f"{_VIEWER_ESTIMATE} AS approx_users"
            )
        )
    )


def genre_summaries(
    sessions: DataFrame,
    content: DataFrame,
    content_genres: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Build a summary per calendar day and genre, plus a daily total with a null genre."""
    genres_with_total = content_genres.select("content_key", "genre_name").unionByName(
        content.select("content_key"), allowMissingColumns=True
    )
    calendar_sessions = filter_to_calendar(sessions, SESSION_DAY, "day", dim_date)
    return (
        skew_join(calendar_sessions, genres_with_total, ["content_key"])
        .groupBy("day", "genre_name")
        .agg(*exprs(*_SUMMARY_AGGREGATES))
    )


def estimate_quarterly_viewers(genre_summaries: DataFrame) -> DataFrame:
    """Merge genre summaries into view counts and estimated viewers by quarter and genre."""
    quarter_cols = exprs("year(day) AS year", "quarter(day) AS quarter")
    return genre_summaries.groupBy(*quarter_cols, "genre_name").agg(
        *exprs("sum(sessions) AS total_views", f"{_VIEWER_ESTIMATE} AS approx_viewers")
    )
