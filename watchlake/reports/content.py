"""Reports on titles, genres and playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.numbers import percent_mean, rounded_ratio
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.operators.ranking import with_rank, top_n, top_n_per_group


def top_content(content_totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the most viewed content items."""
    order_by = [F.desc("total_views"), F.desc("unique_viewers"), F.asc("content_key")]
    return top_n(content_totals.filter("total_views > 0"), order_by, count).selectExpr(
        "rank_no",
        "content_key",
        "title",
        "content_type",
        "genres",
        "total_views",
        "unique_viewers",
        "avg_completion_rate",
        f"{rounded_ratio('total_seconds', 3600)} AS total_watch_hours",
        f"{rounded_ratio('compat_seconds', 3600)} AS compat_watch_hours",
    )


def top_content_by_country(
    activity: DataFrame, dim_users: DataFrame, dim_content: DataFrame, count: int = 3
) -> DataFrame:
    """Return the most viewed titles per country, combining items with the same title and type."""
    by_content = (
        skew_join(
            activity, dim_users.selectExpr("user_key", "country_name"), ["user_key"]
        )
        .groupBy("country_name", "content_key")
        .agg(*exprs("sum(total_sessions) AS views"))
    )
    by_title = (
        by_content.join(dim_content, "content_key")
        .groupBy("country_name", "title", "content_type")
        .agg(*exprs("sum(views) AS total_views"))
    )
    order_by = [F.desc("total_views"), F.asc("title"), F.asc("content_type")]
    return top_n_per_group(by_title, "country_name", order_by, count)


def genres_by_type(popularity: DataFrame) -> DataFrame:
    """Rank (genre, content type) pairs by views, excluding those with no views."""
    order_by = [
        F.desc("total_views"),
        F.desc_nulls_first("total_seconds"),
        F.asc("genre_name"),
        F.asc("content_type"),
    ]
    return with_rank(popularity.filter("total_views > 0"), order_by).selectExpr(
        "rank_no",
        "genre_name",
        "content_type",
        "total_content_items",
        "total_views",
        "unique_viewers",
        f"{rounded_ratio('total_seconds', 3600)} AS total_hours",
        "avg_completion_rate",
        f"{rounded_ratio('total_views', 'total_content_items')} AS avg_views_per_content",
    )


def video_versus_music(popularity: DataFrame) -> DataFrame:
    """Compare content types. Totals are summed across genres, so a viewer counts once per genre."""
    by_type = popularity.groupBy("content_type").agg(
        *exprs(
            "sum(total_content_items) AS total_items",
            "sum(total_views) AS total_views",
            "sum(unique_viewers) AS summed_unique_viewers",
            f"{rounded_ratio('sum(total_seconds)', 3600)} AS total_hours",
            f"{percent_mean('avg_completion_rate')} AS avg_completion",
        )
    )
    return by_type.orderBy(F.desc("total_views"), "content_type")


def quarterly_popularity(popularity_fact: DataFrame) -> DataFrame:
    """Aggregate items played, views and hours by quarter. A session counts once per genre."""
    quarter_keys = exprs(
        "year(activity_date) AS year", "quarter(activity_date) AS quarter"
    )
    by_quarter = popularity_fact.groupBy(*quarter_keys).agg(
        *exprs(
            "count(DISTINCT content_key) AS contents_played",
            "sum(total_views) AS total_views",
            "sum(unique_users) AS summed_unique_users",
            f"{rounded_ratio('sum(total_watch_time_minutes)', 60)} AS total_hours",
        )
    )
    return by_quarter.orderBy(F.desc("year"), F.desc("quarter"))


def longest_playlists(playlist_details: DataFrame, count: int = 10) -> DataFrame:
    """Return the playlists with the most items."""
    non_empty = playlist_details.filter("total_items > 0").drop("content_titles")
    order_by = [
        F.desc("total_items"),
        F.desc_nulls_first("total_duration_minutes"),
        F.asc("playlist_id"),
    ]
    return top_n(non_empty, order_by, count).selectExpr(
        "rank_no",
        "playlist_id",
        "user_name",
        "playlist_name",
        "total_items",
        f"{rounded_ratio('total_duration_minutes', 60)} AS total_duration_hours",
        "playlist_created_at",
    )
