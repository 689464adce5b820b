"""The four materialized aggregates.

Aggregates that measure watch time include the exact `total_seconds` alongside floating-point
hours, so reports can sum and round without losing precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.numbers import (
    hours,
    percent,
    percent_mean,
    percent_sum,
    rounded_ratio,
)
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join, null_safe_join
from watchlake.silver.advertising import AD_KEY, IMPRESSION_DAY
from watchlake.silver.playback import IS_COMPLETED, SESSION_DAY, SESSION_MONTH


def viewings(sessions: DataFrame) -> DataFrame:
    """Pre-aggregate sessions by user and content, the grain needed to count viewers by genre."""
    return sessions.groupBy("user_key", "content_key").agg(
        *exprs(
            "count(*) AS views",
            "sum(duration_seconds) AS seconds",
            f"{percent_sum('watched_pct')} AS watched_pct_sum",
        )
    )


def monthly_user_activity(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate activity by user and month, omitting months with no sessions."""
    monthly_metrics = (
        sessions.selectExpr("*", f"{SESSION_MONTH} AS activity_month")
        .groupBy("user_key", "activity_month")
        .agg(
            *exprs(
                "count(*) AS total_sessions",
                "count(DISTINCT content_key) AS unique_content_watched",
                f"{hours('sum(duration_seconds)')} AS total_hours_watched",
                f"{percent_mean('watched_pct')} AS avg_completion_rate",
                f"count_if({IS_COMPLETED}) AS completed_content_count",
                "sum(duration_seconds) AS total_seconds",
            )
        )
    )
    user_columns = ["full_name", "email", "country_name", "plan_name"]
    return monthly_metrics.join(
        users.selectExpr("user_key", *user_columns), "user_key"
    ).selectExpr(
        "user_key", "activity_month", *user_columns, *monthly_metrics.columns[2:]
    )


def content_popularity_by_genre(
    content_genres: DataFrame, content: DataFrame, viewings: DataFrame
) -> DataFrame:
    """Aggregate views by genre and content type. An item counts fully toward each of its genres."""
    group_keys = ["genre_name", "content_type"]
    content_by_genre = content_genres.selectExpr("content_key", "genre_name").join(
        content.selectExpr("content_key", "content_type"), "content_key"
    )
    item_counts = content_by_genre.groupBy(*group_keys).agg(
        *exprs("count(*) AS total_content_items")
    )
    playback_metrics = (
        skew_join(viewings, content_by_genre, ["content_key"])
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(views) AS views",
                "count(DISTINCT user_key) AS viewers",
                "sum(seconds) AS total_seconds",
                "sum(watched_pct_sum) AS watched_pct_sum",
            )
        )
    )
    return item_counts.join(playback_metrics, group_keys, "left").selectExpr(
        *item_counts.columns,
        "coalesce(views, 0) AS total_views",
        "coalesce(viewers, 0) AS unique_viewers",
        f"{hours('total_seconds')} AS total_hours_watched",
        f"{rounded_ratio('watched_pct_sum', 'views', precision=5)} AS avg_completion_rate",
        "total_seconds",
    )


def ad_performance_metrics(ads: DataFrame, impressions: DataFrame) -> DataFrame:
    """Aggregate impression metrics per ad, including ads with no impressions."""
    impression_metrics = impressions.groupBy(*AD_KEY).agg(
        *exprs(
            "count(*) AS showings",
            "count_if(clicked) AS clicks",
            "count(DISTINCT user_key) AS reach",
            "count(DISTINCT content_key) AS placements",
            "min(impression_ts) AS first_impression_ts",
            "max(impression_ts) AS last_impression_ts",
        )
    )
    return null_safe_join(ads, impression_metrics, AD_KEY, "left").selectExpr(
        *AD_KEY,
        "title AS ad_name",
        "campaign_name",
        "coalesce(showings, 0) AS total_impressions",
        "coalesce(clicks, 0) AS total_clicks",
        f"{percent('clicks', 'showings')} AS ctr_percentage",
        "coalesce(reach, 0) AS unique_users_reached",
        "coalesce(placements, 0) AS content_placements",
        "first_impression_ts",
        "last_impression_ts",
    )


def daily_playback(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by day into the playback columns of `daily_platform_metrics`."""
    return (
        sessions.selectExpr("*", f"{SESSION_DAY} AS metric_date")
        .groupBy("metric_date")
        .agg(
            *exprs(
                "count(DISTINCT user_key) AS daily_active_users",
                "count(*) AS total_sessions",
                "count(DISTINCT content_key) AS unique_content_played",
                f"{hours('sum(duration_seconds)')} AS total_hours_streamed",
                f"{percent_mean('watched_pct')} AS avg_completion_rate",
                f"count_if({IS_COMPLETED}) AS completed_sessions",
                "sum(duration_seconds) AS total_seconds",
            )
        )
    )


def daily_platform_metrics(sessions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return playback and ad metrics per session start date, omitting impression-only days."""
    playback_metrics = daily_playback(sessions)
    impression_metrics = (
        impressions.selectExpr(f"{IMPRESSION_DAY} AS metric_date", "clicked")
        .groupBy("metric_date")
        .agg(*exprs("count(*) AS showings", "count_if(clicked) AS clicks"))
    )
    return playback_metrics.join(impression_metrics, "metric_date", "left").selectExpr(
        *playback_metrics.columns,
        "coalesce(showings, 0) AS total_ad_impressions",
        "coalesce(clicks, 0) AS total_ad_clicks",
    )
