"""Engagement metrics: rolling active users and watch time by plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.numbers import hours, percent
from watchlake.operators.changes import EDIT_ORDER
from watchlake.operators.frames import exprs
from watchlake.operators.ordering import as_of_join
from watchlake.silver.playback import SESSION_DAY, SESSION_MONTH

WEEK_DAYS = 7
MONTH_DAYS = 30


def rolling_active_users(sessions: DataFrame) -> DataFrame:
    """Compute exact daily, trailing 7-day and 30-day active users for each day with a session.

    Each rolling window counts a user once, by their latest active day. An active day remains the
    latest until the next one, so it is enough to count active days by that gap and explode the
    small aggregate over the following days. Each user's window partition has at most one row per
    day, regardless of their session count.
    """
    next_active_day = "lead(day) OVER (PARTITION BY user_key ORDER BY day)"
    gap_counts = (
        sessions.selectExpr("user_key", f"{SESSION_DAY} AS day")
        .distinct()
        .selectExpr(
            "day", f"least(datediff({next_active_day}, day), {MONTH_DAYS}) AS gap"
        )
        .groupBy("day", "gap")
        .agg(*exprs("count(*) AS users"))
    )
    return (
        gap_counts.selectExpr("day", "users", "explode(sequence(0, gap - 1)) AS age")
        .groupBy(*exprs("date_add(day, age) AS metric_date"))
        .agg(
            *exprs(
                "sum(users) FILTER (WHERE age = 0) AS daily_active_users",
                f"sum(users) FILTER (WHERE age < {WEEK_DAYS}) AS weekly_active_users",
                "sum(users) AS monthly_active_users",
            )
        )
        .filter("daily_active_users > 0")
        .selectExpr(
            "*",
            f"{percent('daily_active_users', 'monthly_active_users')} AS stickiness_pct",
        )
    )


def watch_time_by_plan(
    sessions: DataFrame, users: DataFrame, user_changes: DataFrame
) -> DataFrame:
    """Aggregate sessions, users and hours by month and the user's plan at playback time.

    `user_changes` is the user change history with typed row images. Before a user's first change
    the plan comes from `users`; after a deletion it is null.
    """
    plays = sessions.selectExpr("user_key", "start_ts", "duration_seconds")
    plan_changes = user_changes.selectExpr("user_key", *EDIT_ORDER, "new_plan_name")
    by_user = (
        as_of_join(
            plays,
            plan_changes,
            "user_key",
            at="start_ts",
            order=EDIT_ORDER,
            name="change",
        )
        .groupBy("user_key", "change", *exprs(f"{SESSION_MONTH} AS activity_month"))
        .agg(*exprs("count(*) AS plays", "sum(duration_seconds) AS seconds"))
    )
    plan_expr = "IF(change IS NULL, first_plan, change.new_plan_name) AS plan_name"
    return (
        by_user.join(
            users.selectExpr("user_key", "plan_name AS first_plan"), "user_key"
        )
        .groupBy("activity_month", *exprs(plan_expr))
        .agg(
            *exprs(
                "sum(plays) AS total_sessions",
                "count(DISTINCT user_key) AS unique_users",
                f"{hours('sum(seconds)')} AS total_hours",
            )
        )
    )
