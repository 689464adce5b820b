"""Entry points that load silver tables from a directory of input tables.

Each writes its table and any rejected rows to a new scratch directory and returns the stored rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.defaults import CUTOFF_DATE
from watchlake.layers import Layer
from watchlake.model import Model
from watchlake.plans.silver_load import load_silver
from watchlake.silver.playback import SESSION_KEY
from watchlake.sources.writes import read_business_columns


def silver_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the distinct registration countries, with ISO code and region where known."""
    return _load_and_read(spark, input_dir, "countries")


def silver_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load users deduplicated by email, keeping the first valid registration."""
    return _load_and_read(spark, input_dir, "users")


def silver_subscriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load typed subscriptions that match a known user and plan."""
    return _load_and_read(spark, input_dir, "subscriptions")


def silver_content(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the typed content catalog, with durations in minutes."""
    return _load_and_read(spark, input_dir, "content")


def silver_content_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load genres and the content-genre bridge table, and return the bridge table."""
    return _load_and_read(spark, input_dir, "content_genres", "genres")


def silver_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all credited names, each classified as director or artist."""
    return _load_and_read(spark, input_dir, "artists_directors")


def silver_content_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the content-artist bridge table, including each artist's role."""
    return _load_and_read(spark, input_dir, "content_artists")


def silver_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load typed playback sessions that match a known user and content item."""
    return _load_and_read(spark, input_dir, "streaming_sessions")


def silver_ad_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load one campaign per advertiser."""
    return _load_and_read(spark, input_dir, "ad_campaigns")


def silver_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load ads with their campaign and duration."""
    return _load_and_read(spark, input_dir, "ads")


def silver_ad_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load typed impressions, each attributed to the sessions active at its timestamp."""
    return _load_and_read(spark, input_dir, "ad_impressions")


def append_new_users(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Load users before the cutoff, append the rest, and return each with its load run and ID."""
    model = Model(spark, input_dir)
    silver = Layer.scratch(spark, "silver")
    for snapshot in (model.arrived_before(cutoff, "user_registrations"), model):
        loaded_tables = load_silver(snapshot, silver, ["users"])
    return loaded_tables["users"].selectExpr(
        "email",
        "user_key",
        "source_user_id",
        "full_name",
        "created_run AS load_run",
        "user_id AS sequence_id",
    )


def append_new_sessions(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Load sessions as of the cutoff, then append the rest, handling late-arriving logs and content."""
    model = Model(spark, input_dir)
    silver = Layer.scratch(spark, "silver")
    # Store users and content too, so the second run can detect which of them are new.
    tables = ["users", "content", "streaming_sessions"]
    for snapshot in (
        model.arrived_before(cutoff, "raw_streaming_logs", "raw_catalog_data"),
        model,
    ):
        loaded_tables = load_silver(snapshot, silver, tables, keep_rejects=False)
    return loaded_tables["streaming_sessions"].selectExpr(
        *SESSION_KEY,
        "start_ts",
        "duration_seconds",
        "watched_pct",
        "created_run AS load_run",
        "session_id",
    )


def _load_and_read(
    spark: SparkSession, input_dir: str, table: str, *extra_tables: str
) -> DataFrame:
    silver = Layer.one_off(spark, "silver")
    load_silver(Model(spark, input_dir), silver, [table, *extra_tables])
    return read_business_columns(silver[table])
