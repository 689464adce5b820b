"""Concurrent playback sessions, for streaming capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.operators.frames import exprs


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute exact peak concurrency and its first timestamp for each day with a session start.

    Sessions are half-open intervals [start, end); those without an end after the start are dropped.
    A sweep line counts starts as +1 and ends as -1. To avoid sorting a whole day in one task,
    timestamps are rolled up to minutes and then days, keeping each span's net change and peak.
    """
    starts_and_ends = "stack(2, start_ts, 1, end_ts, -1) AS (span, step)"
    deltas = (
        sessions.filter("end_ts > start_ts")
        .selectExpr(starts_and_ends)
        .groupBy("span")
        .agg(*exprs("sum(step) AS change", "count_if(step = 1) AS started"))
        .selectExpr(
            "*",
            "change AS peak",
            "span AS peak_ts",
            "IF(span = date_trunc('day', span), started - change, 0) AS ended_at_midnight",
        )
    )
    # The unpartitioned window is safe because only one row per day remains.
    daily_spans = _roll_up_spans(_roll_up_spans(deltas, "minute"), "day").selectExpr(
        "*", "sum(change) OVER (ORDER BY span) - change AS before"
    )
    return daily_spans.filter("started > 0").selectExpr(
        "date(span) AS metric_date",
        "started AS sessions_started",
        "before - ended_at_midnight AS carried_over",
        "before + greatest(peak, -ended_at_midnight) AS peak_sessions",
        "IF(peak > -ended_at_midnight, peak_ts, span) AS peak_ts",
    )


def _roll_up_spans(spans: DataFrame, unit: str) -> DataFrame:
    """Roll spans up to `unit`. Each `peak` is relative to the concurrency at its span's start."""
    prior_change = f"sum(change) OVER (PARTITION BY date_trunc('{unit}', span) ORDER BY span) - change"
    return (
        spans.selectExpr("*", f"{prior_change} + peak AS level")
        .groupBy(*exprs(f"date_trunc('{unit}', span) AS span"))
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("change", "started", "ended_at_midnight")
                ),
                "max(level) AS peak",
                "min_by(peak_ts, struct(-level, peak_ts)) AS peak_ts",
            )
        )
    )
