"""Read-only checks for duplicate keys, orphaned rows, overlong values and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.numbers import rounded_ratio
from watchlake.functions.text import folded, split_distinct
from watchlake.model import Model
from watchlake.operators import constraints
from watchlake.operators.frames import exprs, union_all
from watchlake.silver.advertising import CAMPAIGN_NAME, with_metadata_fields
from watchlake.silver.playback import SESSION_KEY

# A plausible session lasts from ten seconds to five hours.
MIN_SESSION_SECONDS = 10
MAX_SESSION_SECONDS = 18_000

# Keys whose duplicates drop or fan out rows downstream: (check name, table, key expression).
NATURAL_KEYS = (
    ("registration_email", "user_registrations", folded("email")),
    ("user_source_id", "users", "source_user_id"),
    ("content_source_id", "content", "source_content_id"),
    ("ad_source_id", "ads", "source_ad_id"),
    ("subscription_source_id", "raw_subscription_data", "subscription_id"),
)

# Expected foreign keys of the inputs: (child table, child column, parent table, parent column).
INPUT_FOREIGN_KEYS = (
    ("raw_streaming_logs", "user_id", "users", "source_user_id"),
    ("raw_streaming_logs", "content_id", "content", "source_content_id"),
    ("raw_ad_impressions", "user_id", "users", "source_user_id"),
    ("raw_ad_impressions", "content_id", "content", "source_content_id"),
    ("raw_subscription_data", "user_id", "users", "source_user_id"),
    ("playlists", "user_key", "users", "user_key"),
    ("playlist_items", "content_key", "content", "content_key"),
    ("playlist_items", "playlist_id", "playlists", "playlist_id"),
    ("genre_tree", "parent_genre_id", "genre_tree", "genre_id"),
)

# The declared lengths, in code points, of silver columns that a raw value can exceed.
MAX_LENGTHS = {
    "content_type": 50,
    "payment_status": 50,
    "ad_placement": 50,
    "genre_name": 200,
    "artist_name": 300,
    "campaign_name": 255,
}


def find_duplicate_natural_keys(model: Model) -> DataFrame:
    """Return every non-null natural key that occurs in more than one row."""

    def find_duplicates(check_name: str, table: str, key_expr: str) -> DataFrame:
        keys = (
            model[table]
            .selectExpr(f"{key_expr} AS key_value")
            .filter("key_value IS NOT NULL")
        )
        duplicates = constraints.find_duplicate_keys(keys, ["key_value"])
        return duplicates.selectExpr(f"'{check_name}' AS check_name", "*")

    return union_all(find_duplicates(*natural_key) for natural_key in NATURAL_KEYS)


def count_orphans(model: Model) -> DataFrame:
    """Count the orphaned rows for each input foreign key."""
    return union_all(
        constraints.summarize_foreign_key(
            model[child], column, model[parent], parent_column
        ).selectExpr(f"'{child}' AS child_table", f"'{column}' AS child_column", "*")
        for child, column, parent, parent_column in INPUT_FOREIGN_KEYS
    )


def find_overlong_values(
    catalog: DataFrame, raw_impressions: DataFrame, raw_subscriptions: DataFrame
) -> DataFrame:
    """Return cleaned values that exceed their declared length, with a raw row count for each."""
    metadata = with_metadata_fields(raw_impressions.groupBy("metadata_raw").count())
    value_counts = {
        "content_type": catalog.selectExpr(folded("tipo"), "1"),
        "payment_status": raw_subscriptions.selectExpr(folded("payment_status"), "1"),
        "ad_placement": raw_impressions.selectExpr("trim(ad_placement)", "1"),
        "genre_name": catalog.selectExpr(f"explode({split_distinct('genero')})", "1"),
        "artist_name": catalog.selectExpr(
            f"explode({split_distinct('director_artista')})", "1"
        ),
        "campaign_name": metadata.selectExpr(CAMPAIGN_NAME, "count"),
    }
    value_lengths = union_all(
        df.toDF("long_value", "rows").selectExpr(
            f"'{name}' AS check_name",
            "length(long_value) AS value_length",
            f"{MAX_LENGTHS[name]} AS max_length",
            "*",
        )
        for name, df in value_counts.items()
    )
    return (
        value_lengths.filter("value_length > max_length")
        .groupBy("check_name", "long_value", "value_length", "max_length")
        .agg(*exprs("sum(rows) AS row_count"))
    )


def content_without_genre(content: DataFrame, content_genres: DataFrame) -> DataFrame:
    return content.join(content_genres, "content_key", "left_anti").selectExpr(
        "content_key", "title", "content_type", "release_year"
    )


def anomalous_sessions(
    sessions: DataFrame,
    shortest: int = MIN_SESSION_SECONDS,
    longest: int = MAX_SESSION_SECONDS,
) -> DataFrame:
    """Return sessions whose duration in seconds is out of range, skipping those with no end time."""
    return sessions.filter(
        f"duration_seconds NOT BETWEEN {shortest} AND {longest}"
    ).selectExpr(
        *SESSION_KEY,
        "start_ts",
        "end_ts",
        f"{rounded_ratio('duration_seconds', 60)} AS duration_minutes",
        "watched_pct",
    )
