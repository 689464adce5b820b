"""Reports on campaigns and ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.numbers import percent, rounded_ratio
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.operators.ranking import with_rank, top_n
from watchlake.silver.advertising import AD_KEY


def campaign_ranking(campaign_performance: DataFrame) -> DataFrame:
    """Rank all campaigns that have impressions by click-through rate."""
    order_by = [
        F.desc("click_through_rate_pct"),
        F.desc("total_impressions"),
        F.asc("advertiser"),
    ]
    return with_rank(
        campaign_performance.filter("total_impressions > 0"), order_by
    ).selectExpr(
        "rank_no",
        "advertiser",
        "campaign_name",
        "total_ads",
        "total_impressions",
        "total_clicks",
        "click_through_rate_pct",
        "unique_users_reached",
        f"{rounded_ratio('total_ad_time_seconds', 60)} AS total_ad_time_minutes",
    )


def best_ads(ad_metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ads by click-through rate. A single impression is enough to qualify."""
    order_by = [
        F.desc("ctr_percentage"),
        F.desc("total_impressions"),
        *map(F.asc_nulls_last, AD_KEY),
    ]
    return top_n(ad_metrics.filter("total_impressions > 0"), order_by, count)


def ad_ctr_by_genre(ad_fact: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Compute click-through rate by the primary genre of the content in which the ads ran."""
    ctr = percent("sum(total_clicks)", "sum(total_impressions)")
    return (
        skew_join(
            ad_fact,
            dim_content.selectExpr("content_key", "primary_genre"),
            ["content_key"],
        )
        .groupBy("primary_genre")
        .agg(
            *exprs(
                "sum(total_impressions) AS total_impressions",
                "sum(total_clicks) AS total_clicks",
                f"{ctr} AS ctr_percentage",
                f"count(DISTINCT struct({', '.join(AD_KEY)})) AS distinct_ads",
            )
        )
        .orderBy(F.desc("ctr_percentage"), F.desc("total_impressions"), "primary_genre")
    )
