"""Fact tables: user activity, content popularity and ad performance.

Facts cover only the dates in the date dimension; events on other dates are filtered out.

User activity and ad performance have nearly one row per event. Their events are range-partitioned
with the date as the leading key, so a single shuffle both co-locates each group and prepares the
rows for a date-partitioned write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.numbers import percent, percent_mean, rounded_ratio
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.silver.advertising import AD_KEY, IMPRESSION_DAY
from watchlake.silver.playback import IS_COMPLETED, SESSION_DAY

_TOTAL_SECONDS = "CAST(sum(duration_seconds) AS DECIMAL(18, 2))"
_TOTAL_MINUTES = rounded_ratio("sum(duration_seconds)", 60)


def filter_to_calendar(
    events: DataFrame, date_expr: str, date_col: str, dim_date: DataFrame
) -> DataFrame:
    """Keep events whose SQL `date_expr` is in `dim_date`, adding that date as `date_col`."""
    calendar = dim_date.selectExpr(f"full_date AS {date_col}")
    return events.selectExpr("*", f"{date_expr} AS {date_col}").join(
        calendar, date_col, "left_semi"
    )


def user_activity(sessions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate sessions by user, content, device, start date and start hour."""
    return (
        filter_to_calendar(sessions, SESSION_DAY, "activity_date", dim_date)
        .selectExpr("*", "hour(start_ts) AS activity_hour")
        .repartitionByRange("activity_date", "activity_hour", "user_key", "content_key")
        .groupBy(
            "user_key", "content_key", "device_type", "activity_date", "activity_hour"
        )
        .agg(
            *exprs(
                "count(*) AS total_sessions",
                f"{_TOTAL_SECONDS} AS total_duration_seconds",
                f"{_TOTAL_MINUTES} AS total_duration_minutes",
                f"count_if({IS_COMPLETED}) AS completed_content_count",
                f"{percent_mean('watched_pct')} AS avg_completion_rate",
            )
        )
    )


def content_popularity(
    sessions: DataFrame, content_genres: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate sessions by content and date, with one row per genre (null if there is none).

    Genres are joined as an array and exploded after aggregation to avoid fanning out a popular
    title's sessions. Range partitioning by date and content co-locates each group and prepares the
    rows for a date-partitioned write.
    """
    genres = content_genres.groupBy("content_key").agg(
        *exprs("sort_array(collect_list(genre_name)) AS genres")
    )
    calendar_sessions = filter_to_calendar(
        sessions, SESSION_DAY, "activity_date", dim_date
    )
    daily_metrics = (
        skew_join(calendar_sessions, genres, ["content_key"], "left")
        .repartitionByRange("activity_date", "content_key")
        .groupBy("content_key", "genres", "activity_date")
        .agg(
            *exprs(
                "count(*) AS total_views",
                "count(DISTINCT user_key) AS unique_users",
                f"{_TOTAL_SECONDS} AS total_watch_time_seconds",
                f"{_TOTAL_MINUTES} AS total_watch_time_minutes",
                f"{percent_mean('watched_pct')} AS avg_completion_rate",
            )
        )
    )
    return daily_metrics.selectExpr(
        "content_key",
        "explode_outer(genres) AS genre_name",
        *daily_metrics.columns[2:],
        "total_views AS total_sessions",
    )


def ad_performance(impressions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate impressions by ad, content and date."""
    return (
        filter_to_calendar(impressions, IMPRESSION_DAY, "impression_date", dim_date)
        .repartitionByRange("impression_date", "source_ad_id", "content_key")
        .groupBy(*AD_KEY, "content_key", "impression_date")
        .agg(
            *exprs(
                "count(*) AS total_impressions",
                "count_if(clicked) AS total_clicks",
                f"{percent('count_if(clicked)', 'count(*)')} AS click_through_rate",
                "CAST(ad_duration_seconds * count(*) AS DECIMAL(18, 2)) AS total_ad_time_seconds",
                "count(DISTINCT user_key) AS unique_users",
            )
        )
    )


def compute_date_coverage(dim_date: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add daily session counts to the date dimension, with 0 for dates without activity."""
    daily_counts = (
        sessions.selectExpr(f"{SESSION_DAY} AS full_date").groupBy("full_date").count()
    )
    return dim_date.join(daily_counts, "full_date", "left").selectExpr(
        *dim_date.columns, "coalesce(count, 0) AS total_sessions"
    )


def compute_fact_coverage(
    dim_date: DataFrame, activity: DataFrame, popularity: DataFrame, ads: DataFrame
) -> DataFrame:
    """Add each fact table's daily row count and main measure to the date dimension."""
    fact_specs = (
        (activity, "activity_date", "activity_rows", "total_sessions"),
        (popularity, "activity_date", "popularity_rows", "total_views"),
        (ads, "impression_date", "ad_rows", "total_impressions"),
    )
    coverage = dim_date
    for fact, date_col, row_count_col, measure in fact_specs:
        agg_exprs = exprs(
            f"count(*) AS {row_count_col}", f"sum({measure}) AS {measure}"
        )
        daily_totals = fact.groupBy(*exprs(f"{date_col} AS full_date")).agg(*agg_exprs)
        coverage = coverage.join(daily_totals, "full_date", "left")
    _, _, row_count_cols, measures = zip(*fact_specs)
    metric_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in (*row_count_cols, *measures)
    )
    return coverage.selectExpr(*dim_date.columns, *metric_exprs)
