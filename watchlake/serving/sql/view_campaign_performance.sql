WITH ads AS (
    SELECT advertiser, count(*) AS ads, sum(total_impressions)::BIGINT AS showings,
           sum(total_clicks)::BIGINT AS clicks,
           sum(ad_duration_seconds * greatest(total_impressions, 1)) AS seconds
    FROM ad_performance_metrics GROUP BY ALL
), reached AS (
    SELECT advertiser, count(DISTINCT user_key) AS reach FROM silver_ad_impressions GROUP BY ALL
)
SELECT advertiser, campaign_name, start_date AS campaign_start_date, end_date AS campaign_end_date,
       coalesce(ads, 0) AS total_ads, coalesce(showings, 0) AS total_impressions,
       coalesce(clicks, 0) AS total_clicks,
       round((100 * total_clicks * 1000)::BIGINT // greatest(showings, 1) * 0.001, 2)
           ::DECIMAL(5, 2) AS click_through_rate_pct,
       coalesce(reach, 0) AS unique_users_reached, seconds::DECIMAL(18, 2) AS total_ad_time_seconds
FROM silver_ad_campaigns LEFT JOIN ads USING (advertiser) LEFT JOIN reached USING (advertiser)
