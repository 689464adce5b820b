"""Silver transformations for impressions and the campaigns and ads derived from their metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions import ad_metadata, readings
from watchlake.functions.times import parse_timestamp
from watchlake.operators.frames import compute_once, repartition_if_small
from watchlake.operators.intervals import interval_join
from watchlake.silver import screens
from watchlake.silver.playback import SESSION_KEY, with_user_and_content

# Composite key: the same ad ID with a different advertiser or duration is a separate ad.
AD_KEY = ("source_ad_id", "advertiser", "ad_duration_seconds")

IMPRESSION_DAY = "CAST(impression_ts AS DATE)"

# Name expressions, date range and budget applied to all derived campaigns and ads.
CAMPAIGN_NAME = "'Campaña ' || advertiser"
CAMPAIGN_START = "2024-01-01"
CAMPAIGN_END = "2024-12-31"
CAMPAIGN_BUDGET = "50000.00"
AD_TITLE = "'Anuncio ' || source_ad_id"


def with_metadata_fields(df: DataFrame) -> DataFrame:
    """Add `advertiser`, `ad_duration_seconds` and `bad_duration` from `metadata_raw`.

    Parsing JSON costs far more than grouping by the raw string, so callers deduplicate first.
    """
    parsed = compute_once(df, {"parsed": ad_metadata.parse("metadata_raw")})
    return parsed.selectExpr(
        *df.columns,
        f"{ad_metadata.advertiser('parsed')} AS advertiser",
        f"{ad_metadata.duration_seconds('parsed')} AS ad_duration_seconds",
        f"{ad_metadata.has_invalid_duration('parsed')} AS bad_duration",
    )


def campaigns(raw_impressions: DataFrame) -> DataFrame:
    """Derive one campaign per distinct advertiser in the impression metadata."""
    metadata = with_metadata_fields(raw_impressions.select("metadata_raw").distinct())
    return (
        metadata.filter("advertiser IS NOT NULL")
        .select("advertiser")
        .distinct()
        .selectExpr(
            "advertiser",
            f"{CAMPAIGN_NAME} AS campaign_name",
            f"DATE '{CAMPAIGN_START}' AS start_date",
            f"DATE '{CAMPAIGN_END}' AS end_date",
            f"CAST({CAMPAIGN_BUDGET} AS DECIMAL(14, 2)) AS budget_amount",
        )
    )


def ads(raw_impressions: DataFrame) -> DataFrame:
    """Derive one ad per ad ID, advertiser and valid duration, ignoring impression timestamps."""
    raw_ads = raw_impressions.filter("ad_id IS NOT NULL").selectExpr(
        "ad_id AS source_ad_id", "metadata_raw"
    )
    return (
        with_metadata_fields(raw_ads.distinct())
        .filter("NOT bad_duration")
        .selectExpr(*AD_KEY)
        .distinct()
        .selectExpr("*", f"{AD_TITLE} AS title", f"{CAMPAIGN_NAME} AS campaign_name")
    )


def typed_impressions(raw_impressions: DataFrame) -> DataFrame:
    """Parse and validate impressions that have an ad ID, without resolving foreign keys."""
    return screens.IMPRESSIONS.screened(
        repartition_if_small(raw_impressions, "raw_impression_id"),
        "raw_impression_id",
        "ad_id AS source_ad_id",
        "user_id AS source_user_id",
        "content_id AS source_content_id",
        "impression_ts",
        "trim(ad_placement) AS ad_placement",
        f"{readings.flag('clicked').value} AS clicked",
    )


def timed_impressions(raw_impressions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return impressions with an ad ID and a valid timestamp, for jobs that don't use metadata."""
    parsed = compute_once(
        raw_impressions.filter("ad_id IS NOT NULL"),
        {"impression_ts": parse_timestamp("impression_time")},
    )
    return parsed.filter("impression_ts IS NOT NULL").selectExpr(
        "raw_impression_id",
        "ad_id",
        "user_id",
        "content_id",
        "impression_ts",
        f"{readings.flag('clicked').value} AS clicked",
        *extra_columns,
    )


def impressions(
    typed: DataFrame,
    ads: DataFrame,
    users: DataFrame,
    content: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Join each valid impression to all ads with its ad ID and all sessions active at that time.

    Impressions with no matching user, content or session are kept with null keys. Ads are joined
    last so that their fan-out doesn't inflate the input to the interval join.
    """
    enriched = with_user_and_content(
        typed.filter("NOT is_faulty"), users, content, "left"
    )
    impression_columns = (
        "raw_impression_id",
        "source_ad_id",
        "impression_ts",
        "ad_placement",
        "clicked",
    )
    attributed = interval_join(
        enriched.select(*impression_columns, "user_key", "content_key"),
        sessions.selectExpr(*SESSION_KEY, "start_ts", "end_ts"),
        ["user_key", "content_key"],
        at="impression_ts",
        start="start_ts",
        end="end_ts",
    )
    return attributed.join(ads.selectExpr(*AD_KEY), "source_ad_id").selectExpr(
        "raw_impression_id",
        *AD_KEY,
        "user_key",
        "content_key",
        "raw_log_id",
        "impression_ts",
        "ad_placement",
        "clicked",
    )
