"""Entry points for views and aggregates over a directory of input tables.

Aggregates are published to a new scratch directory and read back from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.defaults import CUTOFF_DATE
from watchlake.layers import Layer
from watchlake.model import Model, get_transitive_dependencies
from watchlake.plans.silver_load import load_silver
from watchlake.sources.tables import Table

_EVENT_INPUTS = ("raw_streaming_logs", "raw_ad_impressions")


def view_user_profile(
    spark: SparkSession, input_dir: str, user_key: int | None = None
) -> DataFrame:
    """Return user profiles, optionally filtered to one user."""
    return Model(spark, input_dir).of_user(user_key)["view_user_profile"]


def view_content_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every content item with its genres, artists and viewership metrics."""
    return Model(spark, input_dir)["view_content_catalog"]


def view_playback_history(
    spark: SparkSession, input_dir: str, user_key: int | None = None
) -> DataFrame:
    """Return playback history, optionally filtered to one user."""
    return Model(spark, input_dir).of_user(user_key)["view_playback_history"]


def view_playlist_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every playlist with its owner, titles and total duration."""
    return Model(spark, input_dir)["view_playlist_details"]


def view_campaign_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every campaign with its ad count, impressions, clicks and reach."""
    return Model(spark, input_dir)["view_campaign_performance"]
