SELECT ad.source_ad_id, ad.advertiser, ad.ad_duration_seconds, title AS ad_name, campaign_name,
       count(impression_ts) AS total_impressions, count(*) FILTER (clicked) AS total_clicks,
       round((100 * count(*) FILTER (clicked) * 1000)::BIGINT // count(*) * 0.001, 2)
           ::DECIMAL(5, 2) AS ctr_percentage,
       count(DISTINCT user_key) AS unique_users_reached,
       count(DISTINCT content_key) AS content_placements,
       min(impression_ts) AS first_impression_ts, max(impression_ts) AS last_impression_ts
FROM silver_ads ad
LEFT JOIN silver_ad_impressions shown
    ON shown.source_ad_id = ad.source_ad_id
    AND shown.advertiser IS NOT DISTINCT FROM ad.advertiser
    AND shown.ad_duration_seconds IS NOT DISTINCT FROM ad.ad_duration_seconds
GROUP BY ALL
