"""Report entry points that run directly against a directory of input tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.entities import SUBSCRIPTIONS, USERS
from watchlake.audit.feeds import recorded_history
from watchlake.defaults import AS_OF
from watchlake.model import Model
from watchlake.reports import changes, platform
from watchlake.reports.pack import build_report, save_reports
from watchlake.scratch import scratch_folder
from watchlake.serving.aggregates import daily_playback
from watchlake.session import run_concurrently


def report_top_content(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten most viewed content items."""
    return build_report(Model(spark, input_dir), "report_top_content")


def report_top_content_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three most viewed titles in each country."""
    return build_report(Model(spark, input_dir), "report_top_content_by_country")


def report_genres_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank genres and content types by views."""
    return build_report(Model(spark, input_dir), "report_genres_by_type")


def report_video_versus_music(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare metrics across content types."""
    return build_report(Model(spark, input_dir), "report_video_versus_music")


def report_quarterly_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the content count, views and watch hours per quarter."""
    return build_report(Model(spark, input_dir), "report_quarterly_popularity")


def report_longest_playlists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten playlists with the most items."""
    return build_report(Model(spark, input_dir), "report_longest_playlists")


def report_user_plays_by_type(
    spark: SparkSession, input_dir: str, user_key: int | None = None
) -> DataFrame:
    """Return playback counts per content type, optionally filtered to one user."""
    return build_report(
        Model(spark, input_dir).of_user(user_key), "report_user_plays_by_type"
    )


def report_device_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the user count, session count and completion rate per device."""
    return build_report(Model(spark, input_dir), "report_device_usage")


def report_most_active_users(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten users by watch time in the month of `as_of`."""
    return build_report(Model(spark, input_dir), "report_most_active_users", as_of)


def report_user_monthly_trend(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    user_key: int | None = None,
) -> DataFrame:
    """Return monthly activity starting six months before `as_of`, optionally for one user."""
    return build_report(
        Model(spark, input_dir).of_user(user_key), "report_user_monthly_trend", as_of
    )


def report_activity_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return user and session counts, watch hours and completion rate by hour of day."""
    return build_report(Model(spark, input_dir), "report_activity_by_hour")


def report_weekend_versus_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare weekend and weekday activity."""
    return build_report(Model(spark, input_dir), "report_weekend_versus_weekday")


def report_plan_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare metrics across subscription plans."""
    return build_report(Model(spark, input_dir), "report_plan_comparison")


def report_campaign_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank campaigns by click-through rate."""
    return build_report(Model(spark, input_dir), "report_campaign_ranking")


def report_best_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten ads with the highest click-through rate."""
    return build_report(Model(spark, input_dir), "report_best_ads")


def report_ad_ctr_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the click-through rate by genre of the content in which the ads ran."""
    return build_report(Model(spark, input_dir), "report_ad_ctr_by_genre")


def report_last_week_kpis(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily KPIs starting one week before `as_of`."""
    return build_report(Model(spark, input_dir), "report_last_week_kpis", as_of)


def report_weekly_trend(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return active users, sessions and hours per week, starting four weeks before `as_of`."""
    sessions = Model(spark, input_dir)["streaming_sessions"]
    return platform.weekly_trend(daily_playback(sessions), as_of)


def report_platform_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total counts of users, content items, sessions, impressions and playlists."""
    return build_report(Model(spark, input_dir), "report_platform_totals")


def report_latest_user_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten most recent changes to user records."""
    return changes.latest_user_changes(recorded_history(Model(spark, input_dir), USERS))


def report_recent_subscription_changes(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return subscription changes made on or after `as_of`."""
    history = recorded_history(Model(spark, input_dir), SUBSCRIPTIONS)
    return changes.recent_subscription_changes(history, as_of)


def run_report_pack(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all reports, by default to a new scratch directory, and return their row counts."""
    model = Model(spark, input_dir).sharing("users", "content")
    shared_model, users_history, subscriptions_history = run_concurrently(
        spark,
        [
            partial(_with_shared_events, model),
            partial(recorded_history, model, USERS),
            partial(recorded_history, model, SUBSCRIPTIONS),
        ],
    )
    report_model = shared_model.using(
        users_history=users_history, subscriptions_history=subscriptions_history
    )
    return save_reports(
        report_model, as_of, output_dir or scratch_folder(spark, "reports")
    )


def _with_shared_events(model: Model) -> Model:
    """Materialize the tables used by multiple reports so each is computed only once."""
    silver_model = model.sharing(
        "streaming_sessions", "typed_impressions", "ads", "content_genres"
    )
    return silver_model.sharing(
        "ad_impressions", "fact_user_activity", "content_popularity_by_genre"
    )
