"""Business views over the silver tables.

Each one-to-many relationship is aggregated to one row per key before joining, so sessions never
fan out across genres, artists or subscriptions. Legacy reports inflated watch time through this
fan-out; `compat_watch_time_minutes` reproduces their value alongside the correct one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.numbers import minutes, percent, percent_mean, rounded_ratio
from watchlake.functions.text import concat_sorted
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.silver import accounts
from watchlake.silver.advertising import AD_KEY
from watchlake.silver.playback import SESSION_KEY

# Playlist titles are sorted and concatenated in buckets of this many positions.
_POSITIONS_PER_BUCKET = 1024


def user_profile(
    users: DataFrame, subscriptions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per user and active subscription period, with a null period if none exists."""
    active_periods = (
        subscriptions.filter("payment_status = 'active'")
        .groupBy("user_key", "payment_status", "start_date", "end_date")
        .agg(*exprs("count(*) AS subscription_rows"))
    )
    playback_metrics = sessions.groupBy("user_key").agg(
        *exprs(
            "max(start_ts) AS last_activity_ts",
            "count(*) AS sessions",
            "sum(duration_seconds) AS seconds",
        )
    )
    compat_seconds = "seconds * CAST(coalesce(subscription_rows, 1) AS DOUBLE)"
    return (
        users.join(playback_metrics, "user_key", "left")
        .join(active_periods, "user_key", "left")
        .selectExpr(
            "user_key",
            "full_name",
            "email",
            "country_name",
            f"{accounts.iso_code('country_name')} AS country_code",
            f"{accounts.country_region('country_name')} AS region",
            "plan_name AS subscription_plan",
            "plan_price",
            "payment_status AS subscription_status",
            "start_date AS subscription_start_date",
            "end_date AS subscription_end_date",
            "registration_ts",
            "active AS is_active",
            "last_activity_ts",
            "coalesce(sessions, 0) AS total_sessions",
            f"{minutes('seconds')} AS total_watch_time_minutes",
            f"{rounded_ratio('seconds', 3600)} AS total_watch_time_hours",
            f"{minutes(compat_seconds)} AS compat_watch_time_minutes",
        )
    )


def content_totals(
    content: DataFrame,
    content_genres: DataFrame,
    content_artists: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return `content_catalog` rows with both watch times in exact seconds for reports to round."""
    artist_lists = content_artists.groupBy("content_key").agg(
        *exprs(
            f"{concat_sorted('artist_name', distinct=True)} AS artists_directors",
            "count(*) AS artist_rows",
        )
    )
    playback_metrics = sessions.groupBy("content_key").agg(
        *exprs(
            "count(*) AS views",
            "count(DISTINCT user_key) AS viewers",
            f"{percent_mean('watched_pct')} AS avg_completion_rate",
            "sum(duration_seconds) AS total_seconds",
        )
    )
    return (
        content.join(_genre_lists(content_genres), "content_key", "left")
        .join(artist_lists, "content_key", "left")
        .join(playback_metrics, "content_key", "left")
        .selectExpr(
            "content_key",
            "title",
            "content_type",
            "release_year",
            "duration_minutes",
            "genres",
            "artists_directors",
            "coalesce(views, 0) AS total_views",
            "coalesce(viewers, 0) AS unique_viewers",
            "avg_completion_rate",
            "total_seconds",
            "total_seconds * coalesce(genre_rows, 1) * coalesce(artist_rows, 1) AS compat_seconds",
        )
    )


def content_catalog(content_totals: DataFrame) -> DataFrame:
    """Return genres, artists and viewership metrics per content item, including unplayed items."""
    return content_totals.selectExpr(
        "* EXCEPT (total_seconds, compat_seconds)",
        f"{minutes('total_seconds')} AS total_watch_time_minutes",
        f"{minutes('compat_seconds')} AS compat_watch_time_minutes",
    )


def playback_history(
    sessions: DataFrame, users: DataFrame, content: DataFrame, content_genres: DataFrame
) -> DataFrame:
    """Return one row per session with its user, content, device and genres.

    Users are joined last to avoid carrying their names through another shuffle. This also lets
    downstream per-user aggregations skip a shuffle.
    """
    user_details = users.selectExpr(
        "user_key", "full_name AS user_name", "email AS user_email"
    )
    content_details = content.join(
        _genre_lists(content_genres), "content_key", "left"
    ).selectExpr("content_key", "title", "content_type", "duration_minutes", "genres")
    return (
        skew_join(sessions, content_details, ["content_key"])
        .join(user_details, "user_key")
        .selectExpr(
            *SESSION_KEY,
            "user_name",
            "user_email",
            "title AS content_title",
            "content_type",
            "duration_minutes AS content_duration_minutes",
            "start_ts AS playback_start",
            "end_ts AS playback_end",
            f"{rounded_ratio('duration_seconds', 60)} AS session_duration_minutes",
            "watched_pct AS completion_percentage",
            "device_type",
            "genres",
        )
    )


def playlist_details(
    playlists: DataFrame,
    playlist_items: DataFrame,
    users: DataFrame,
    content: DataFrame,
) -> DataFrame:
    """Return one row per playlist owned by a known user, with its titles ordered by position."""
    owners = users.selectExpr("user_key", "full_name AS user_name")
    return (
        playlists.join(owners, "user_key")
        .join(_playlist_contents(playlist_items, content), "playlist_id", "left")
        .selectExpr(
            "playlist_id",
            "user_key",
            "user_name",
            "playlist_name",
            "description AS playlist_description",
            "created_at AS playlist_created_at",
            "coalesce(items, 0) AS total_items",
            "titles AS content_titles",
            "CAST(minutes AS DECIMAL(18, 2)) AS total_duration_minutes",
        )
    )


def _playlist_contents(playlist_items: DataFrame, content: DataFrame) -> DataFrame:
    """Aggregate the item count, ordered titles and total minutes per playlist.

    A two-stage aggregation spreads long playlists across tasks: buckets are sorted in parallel,
    and the final stage only concatenates the per-bucket strings.
    """

    def concat_titles(order_column: str, text_column: str) -> str:
        sorted_items = f"sort_array(collect_list(IF({text_column} IS NULL, NULL, struct({order_column}, {text_column}))))"
        return f"IF(count({text_column}) = 0, NULL, array_join({sorted_items}.{text_column}, ' | ')) AS titles"

    content_details = content.selectExpr("content_key", "title", "duration_minutes")
    return (
        playlist_items.join(content_details, "content_key", "left")
        .selectExpr("*", f"floor(item_position / {_POSITIONS_PER_BUCKET}) AS stretch")
        .groupBy("playlist_id", "stretch")
        .agg(
            *exprs(
                "count(*) AS items",
                "sum(duration_minutes) AS minutes",
                concat_titles("item_position", "title"),
            )
        )
        .groupBy("playlist_id")
        .agg(
            *exprs(
                "sum(items) AS items",
                "sum(minutes) AS minutes",
                concat_titles("stretch", "titles"),
            )
        )
    )


def campaign_performance(
    campaigns: DataFrame, ads: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Aggregate metrics per campaign. An ad with no impressions adds its duration to ad time once.

    Ads are unioned with impressions as placeholder rows that don't count as impressions. Grouping
    sets then compute counts (by ad) and reach (by advertiser and user) in a single pass.
    """
    impressions_and_ads = impressions.selectExpr(
        *AD_KEY, "user_key", "clicked", "true AS shown"
    ).unionByName(ads.selectExpr(*AD_KEY), allowMissingColumns=True)
    counts_by_ad_or_user = impressions_and_ads.groupingSets(
        [list(AD_KEY), ["advertiser", "user_key"]], *AD_KEY, "user_key"
    ).agg(
        *exprs(
            "grouping(user_key) = 1 AS is_ad",
            "count_if(shown) AS showings",
            "count_if(clicked) AS clicks",
        )
    )
    advertiser_totals = counts_by_ad_or_user.groupBy("advertiser").agg(
        *exprs(
            "count_if(is_ad) AS ads",
            "sum(showings) FILTER (WHERE is_ad) AS showings",
            "sum(clicks) FILTER (WHERE is_ad) AS clicks",
            "sum(ad_duration_seconds * greatest(showings, 1)) FILTER (WHERE is_ad) AS seconds",
            "count(user_key) AS reach",
        )
    )
    return campaigns.join(advertiser_totals, "advertiser", "left").selectExpr(
        "advertiser",
        "campaign_name",
        "start_date AS campaign_start_date",
        "end_date AS campaign_end_date",
        "coalesce(ads, 0) AS total_ads",
        "coalesce(showings, 0) AS total_impressions",
        "coalesce(clicks, 0) AS total_clicks",
        f"{percent('clicks', 'showings')} AS click_through_rate_pct",
        "coalesce(reach, 0) AS unique_users_reached",
        "CAST(seconds AS DECIMAL(18, 2)) AS total_ad_time_seconds",
    )


def _genre_lists(content_genres: DataFrame) -> DataFrame:
    return content_genres.groupBy("content_key").agg(
        *exprs(f"{concat_sorted('genre_name')} AS genres", "count(*) AS genre_rows")
    )
