SELECT source_ad_id, advertiser, ad_duration_seconds, content_key,
       impression_ts::DATE AS impression_date, count(*) AS total_impressions,
       count(*) FILTER (clicked) AS total_clicks,
       round((100 * count_if(clicked) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS click_through_rate,
       sum(ad_duration_seconds)::DECIMAL(18, 2) AS total_ad_time_seconds,
       count(DISTINCT user_key) AS unique_users
FROM silver_ad_impressions
WHERE year(impression_ts) BETWEEN 2024 AND 2026
GROUP BY ALL
