SELECT primary_genre, count(*) AS total_impressions, count(*) FILTER (clicked) AS total_clicks,
       round((100 * count_if(clicked) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS ctr_percentage,
       count(DISTINCT (source_ad_id, advertiser, ad_duration_seconds)) AS distinct_ads
FROM silver_ad_impressions JOIN dim_content USING (content_key)
WHERE year(impression_ts) BETWEEN 2024 AND 2026
GROUP BY ALL
