"""The report pack: all business, audit and quality reports over a single warehouse snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from watchlake.model import Model
from watchlake.operators.frames import row_counts
from watchlake.quality import checks
from watchlake.reports import advertising, audience, changes, content, platform
from watchlake.sources.plain_files import save_plain_parquet

_AS_OF = "as_of"

# Report name -> (function, *arguments). Each argument is a model table name or the as-of marker.
REPORTS = {
    "report_top_content": (content.top_content, "content_totals"),
    "report_top_content_by_country": (
        content.top_content_by_country,
        "fact_user_activity",
        "dim_users",
        "dim_content",
    ),
    "report_genres_by_type": (content.genres_by_type, "content_popularity_by_genre"),
    "report_video_versus_music": (
        content.video_versus_music,
        "content_popularity_by_genre",
    ),
    "report_quarterly_popularity": (
        content.quarterly_popularity,
        "fact_content_popularity",
    ),
    "report_longest_playlists": (content.longest_playlists, "view_playlist_details"),
    "report_user_plays_by_type": (audience.user_plays_by_type, "view_playback_history"),
    "report_device_usage": (audience.device_usage, "streaming_sessions"),
    "report_most_active_users": (
        audience.most_active_users,
        "monthly_user_activity",
        _AS_OF,
    ),
    "report_user_monthly_trend": (
        audience.user_monthly_trend,
        "monthly_user_activity",
        _AS_OF,
    ),
    "report_activity_by_hour": (
        audience.activity_by_hour,
        "fact_user_activity",
        "dim_time_of_day",
    ),
    "report_weekend_versus_weekday": (
        audience.weekend_versus_weekday,
        "fact_user_activity",
        "dim_date",
    ),
    "report_plan_comparison": (
        audience.plan_comparison,
        "dim_users",
        "fact_user_activity",
    ),
    "report_campaign_ranking": (
        advertising.campaign_ranking,
        "view_campaign_performance",
    ),
    "report_best_ads": (advertising.best_ads, "ad_performance_metrics"),
    "report_ad_ctr_by_genre": (
        advertising.ad_ctr_by_genre,
        "fact_ad_performance",
        "dim_content",
    ),
    "report_last_week_kpis": (
        platform.last_week_kpis,
        "daily_platform_metrics",
        _AS_OF,
    ),
    "report_weekly_trend": (platform.weekly_trend, "daily_platform_metrics", _AS_OF),
    "report_platform_totals": (
        platform.platform_totals,
        "users",
        "content",
        "streaming_sessions",
        "ad_impressions",
        "playlists",
    ),
    "report_latest_user_changes": (changes.latest_user_changes, "users_history"),
    "report_recent_subscription_changes": (
        changes.recent_subscription_changes,
        "subscriptions_history",
        _AS_OF,
    ),
    "check_content_without_genre": (
        checks.content_without_genre,
        "content",
        "content_genres",
    ),
    "check_anomalous_sessions": (checks.anomalous_sessions, "streaming_sessions"),
}

# Maximum lookback from the as-of date, in days, for reports on date-partitioned aggregates.
_LOOKBACK_DAYS = {
    "report_last_week_kpis": 7,
    "report_weekly_trend": 4 * 7,
    "report_most_active_users": 30,
    "report_user_monthly_trend": 30 + 6 * 31,
}


def build_report(model: Model, name: str, as_of: date | None = None) -> DataFrame:
    """Build a report by name. Date-relative reports need `as_of` and read only recent partitions."""
    report_fn, *arguments = REPORTS[name]
    tables = [argument for argument in arguments if argument != _AS_OF]
    if _AS_OF not in arguments:
        return report_fn(*model.together(*tables))
    if as_of is None:
        raise ValueError(f"{name} needs an as-of day")
    if name in _LOOKBACK_DAYS:
        model = model.since(as_of - timedelta(days=_LOOKBACK_DAYS[name]), *tables)
    return report_fn(*model.together(*tables), as_of)


def save_reports(model: Model, as_of: date, output_dir: str) -> DataFrame:
    """Write every report as plain Parquet, overwriting earlier output, and return the row counts.

    All reports are planned before any of them runs, so they read the same table versions.
    """
    report_dfs = {name: build_report(model, name, as_of) for name in REPORTS}
    return row_counts(
        save_plain_parquet(model.spark, output_dir, report_dfs), "report_name"
    )
