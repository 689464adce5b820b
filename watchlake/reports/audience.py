"""Reports on audience activity by user, time, device and plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.numbers import percent_mean, percent_sum, rounded_ratio
from watchlake.operators.frames import exprs
from watchlake.operators.ranking import top_n

# Display labels for weekends and weekdays.
WEEKEND_LABEL = "Fin de Semana"
WEEKDAY_LABEL = "Días Laborables"

_MONTHLY_METRICS = (
    "activity_month",
    "total_sessions",
    "unique_content_watched",
    f"{rounded_ratio('total_seconds', 3600)} AS hours_watched",
    "avg_completion_rate",
    "completed_content_count",
)


def user_plays_by_type(playback_history: DataFrame) -> DataFrame:
    """Aggregate plays, completion rate and minutes by user and content type."""
    return playback_history.groupBy("user_key", "content_type", "user_name").agg(
        *exprs(
            "count(*) AS total_plays",
            f"{percent_mean('completion_percentage')} AS avg_completion_rate",
            "CAST(sum(session_duration_minutes) AS DECIMAL(18, 2)) AS total_minutes",
        )
    )


def device_usage(sessions: DataFrame) -> DataFrame:
    """Aggregate users, sessions and completion rate by device type."""
    by_device = sessions.groupBy("device_type").agg(
        *exprs(
            "count(DISTINCT user_key) AS unique_users",
            "count(*) AS total_sessions",
            f"{percent_mean('watched_pct')} AS avg_completion_rate",
        )
    )
    return by_device.orderBy(F.desc("total_sessions"), "device_type")


def most_active_users(monthly: DataFrame, as_of: date, count: int = 10) -> DataFrame:
    """Return the top users by watch time in the month of the as-of date."""
    current_month = monthly.filter(f"activity_month = DATE '{as_of.replace(day=1)}'")
    order_by = [F.desc_nulls_last("total_seconds"), F.asc("user_key")]
    return top_n(current_month, order_by, count).selectExpr(
        "rank_no",
        "user_key",
        "full_name",
        "email",
        "country_name",
        "plan_name",
        *_MONTHLY_METRICS,
    )


def user_monthly_trend(monthly: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Return each user's monthly metrics, starting `months` months before the as-of month."""
    first_month = f"add_months(DATE '{as_of.replace(day=1)}', {-months})"
    return monthly.filter(f"activity_month >= {first_month}").selectExpr(
        "user_key", *_MONTHLY_METRICS
    )


def activity_by_hour(activity: DataFrame, dim_time_of_day: DataFrame) -> DataFrame:
    """Aggregate users, sessions, watch hours and completion rate by hour of day."""
    hourly = activity.groupBy("activity_hour").agg(
        *exprs(
            "count(DISTINCT user_key) AS unique_users",
            "sum(total_sessions) AS total_sessions",
            f"{rounded_ratio('sum(total_duration_minutes)', 60)} AS total_hours",
            f"{percent_mean('avg_completion_rate')} AS avg_completion_rate",
        )
    )
    hour_lookup = dim_time_of_day.selectExpr(
        "hour AS activity_hour", "time_period", "is_business_hours"
    )
    return hour_lookup.join(hourly, "activity_hour").orderBy("activity_hour")


def weekend_versus_weekday(activity: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compare weekend and weekday activity. Averages are per row of the activity fact table."""
    date_lookup = dim_date.selectExpr("full_date AS activity_date", "is_weekend")
    avg_hours = rounded_ratio(
        "sum(total_duration_minutes)", "60 * count(total_duration_minutes)"
    )
    return (
        activity.join(date_lookup, "activity_date")
        .groupBy("is_weekend")
        .agg(
            *exprs(
                f"IF(is_weekend, '{WEEKEND_LABEL}', '{WEEKDAY_LABEL}') AS period_name",
                "count(DISTINCT user_key) AS unique_users",
                "sum(total_sessions) AS total_sessions",
                f"{avg_hours} AS avg_hours",
                f"{percent_mean('avg_completion_rate')} AS avg_completion_rate",
            )
        )
        .orderBy("is_weekend")
    )


def plan_comparison(dim_users: DataFrame, activity: DataFrame) -> DataFrame:
    """Compare plans, including users with no activity. Averages are per activity fact row."""
    by_user = activity.groupBy("user_key").agg(
        *exprs(
            "count(*) AS facts",
            "count(total_duration_minutes) AS timed_facts",
            "sum(total_duration_minutes) AS minutes",
            "sum(total_sessions) AS sessions",
            f"{percent_sum('avg_completion_rate')} AS rates",
        )
    )
    return (
        dim_users.filter("current_plan_name IS NOT NULL")
        .join(by_user, "user_key", "left")
        .groupBy("current_plan_name")
        .agg(
            *exprs(
                "count(*) AS total_users",
                f"{rounded_ratio('sum(minutes)', '60 * sum(timed_facts)')} AS avg_hours",
                f"{rounded_ratio('sum(sessions)', 'sum(facts)')} AS avg_sessions",
                f"{rounded_ratio('sum(rates)', 'sum(facts)', precision=5)} AS avg_completion_rate",
            )
        )
        .orderBy(F.desc_nulls_first("avg_hours"), "current_plan_name")
    )
