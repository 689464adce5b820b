"""Dimension tables: date, time of day, users, content, devices and genres."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions.text import concat_sorted
from watchlake.operators.frames import exprs, first_per_key
from watchlake.silver import accounts
from watchlake.silver.playback import SESSION_DAY

# Default start and end dates (inclusive) of the date dimension.
CALENDAR_RANGE = (date(2024, 1, 1), date(2026, 12, 31))

# Month and day names are padded with spaces to this length.
NAME_WIDTH = 9

# Four six-hour day periods starting at midnight, and the business hours.
DAY_PERIODS = ("Madrugada", "Mañana", "Tarde", "Noche")
FIRST_BUSINESS_HOUR = 8
LAST_BUSINESS_HOUR = 17

# Keywords used to categorize devices. The first matching category wins.
DEVICE_CATEGORIES = {
    "Mobile": ("mobile", "phone"),
    "Tablet": ("tablet", "ipad"),
    "TV": ("tv", "smart"),
    "Desktop": ("web", "browser"),
}


def dim_date(
    spark: SparkSession,
    first: date = CALENDAR_RANGE[0],
    last: date = CALENDAR_RANGE[1],
    padded: bool = True,
) -> DataFrame:
    """Build one row per day. Weeks are ISO weeks, and `day_of_week` starts at 0 for Sunday."""

    def format_name(pattern: str) -> str:
        name_expr = f"date_format(full_date, '{pattern}')"
        return f"rpad({name_expr}, {NAME_WIDTH})" if padded else name_expr

    days = spark.range((last - first).days + 1, numPartitions=1).selectExpr(
        f"date_add(DATE '{first}', CAST(id AS INT)) AS full_date"
    )
    return days.selectExpr(
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        f"{format_name('MMMM')} AS month_name",
        "weekofyear(full_date) AS week",
        "day(full_date) AS day_of_month",
        "dayofweek(full_date) - 1 AS day_of_week",
        f"{format_name('EEEE')} AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "false AS is_holiday",
    )


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """Build one row per hour of the day."""
    hours = spark.range(24, numPartitions=1).selectExpr("CAST(id AS INT) AS hour")
    return hours.selectExpr(
        "hour",
        f"array{DAY_PERIODS}[hour div {24 // len(DAY_PERIODS)}] AS time_period",
        f"hour BETWEEN {FIRST_BUSINESS_HOUR} AND {LAST_BUSINESS_HOUR} AS is_business_hours",
    )


def dim_users(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build one row per user, with country, plan and last playback date."""
    last_activity = sessions.groupBy("user_key").agg(
        *exprs(f"max({SESSION_DAY}) AS last_activity_date")
    )
    return users.join(last_activity, "user_key", "left").selectExpr(
        "user_key",
        "source_user_id",
        "full_name",
        "email",
        "country_name",
        f"{accounts.iso_code('country_name')} AS country_iso_code",
        f"{accounts.country_region('country_name')} AS region",
        "plan_name AS current_plan_name",
        f"{accounts.plan_price('plan_name')} AS current_plan_price",
        "CAST(registration_ts AS DATE) AS registration_date",
        "active AS is_active",
        "last_activity_date",
    )


def dim_content(
    content: DataFrame,
    content_genres: DataFrame,
    content_artists: DataFrame,
    collation: str = "UTF8_BINARY",
) -> DataFrame:
    """Build one row per content item with sorted genres and artists; the first of each is primary.

    Names sort by code point by default. Use the 'UNICODE' collation for dictionary order.
    """

    def aggregate_names(bridge_df: DataFrame, entity: str) -> DataFrame:
        collated_name = f"collate({entity}_name, '{collation}')"
        return bridge_df.groupBy("content_key").agg(
            *exprs(
                f"collate({concat_sorted(collated_name)}, 'UTF8_BINARY') AS {entity}s_list",
                f"collate(min({collated_name}), 'UTF8_BINARY') AS primary_{entity}",
            )
        )

    genres = aggregate_names(content_genres, "genre")
    artists = aggregate_names(content_artists, "artist")
    attributes = content.selectExpr(
        "content_key",
        "source_content_id",
        "title",
        "content_type",
        "release_year",
        "duration_minutes",
        "description",
    )
    return attributes.join(genres, "content_key", "left").join(
        artists, "content_key", "left"
    )


def dim_devices(devices: DataFrame) -> DataFrame:
    """Build one row per device, with its category."""
    when_clauses = " ".join(
        f"WHEN lower(device_type) RLIKE '{'|'.join(keywords)}' THEN '{category}'"
        for category, keywords in DEVICE_CATEGORIES.items()
    )
    return devices.selectExpr(
        "device_type",
        "operating_system",
        f"CASE {when_clauses} ELSE 'Other' END AS device_category",
    )


def deduplicate_genre_tree(genre_tree: DataFrame) -> DataFrame:
    """Deduplicate the genre tree by genre name, keeping the row with the lowest id."""
    nodes = genre_tree.selectExpr("genre_name", "genre_id", "parent_genre_id")
    return first_per_key(nodes, ["genre_name"], "genre_id")


def dim_genres(genres: DataFrame, genre_tree: DataFrame) -> DataFrame:
    """Build one row per catalog genre, with its parent and a 'parent > genre' path."""
    parents = genre_tree.selectExpr(
        "genre_id AS parent_genre_id", "genre_name AS parent_genre_name"
    )
    with_parent = deduplicate_genre_tree(genre_tree).join(parents, "parent_genre_id")
    return (
        genres.select("genre_name")
        .join(with_parent, "genre_name", "left")
        .selectExpr(
            "genre_name",
            "parent_genre_name",
            "concat_ws(' > ', parent_genre_name, genre_name) AS genre_hierarchy",
        )
    )
