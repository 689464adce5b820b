WITH early_impressions AS (
    SELECT raw_impression_id, source_ad_id, user_key, content_key, impression_ts,
           greatest(count(DISTINCT early_sessions.raw_log_id), 1) AS copies
    FROM silver_ad_impressions
    JOIN raw_ad_impressions USING (raw_impression_id)
    LEFT JOIN early_sessions USING (raw_log_id, user_key, content_key)
    WHERE fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z'
    GROUP BY ALL
), shown AS (
    SELECT impression_ts::DATE AS metric_date, sum(copies)::BIGINT AS showings
    FROM early_impressions JOIN early_ads USING (source_ad_id) GROUP BY ALL
), played AS (
    SELECT start_ts::DATE AS metric_date, count(*) AS sessions_before
    FROM early_sessions GROUP BY ALL
)
SELECT daily_platform_metrics.*, sessions_before,
       if(sessions_before > 0, coalesce(showings, 0), NULL) AS impressions_before
FROM daily_platform_metrics LEFT JOIN played USING (metric_date) LEFT JOIN shown USING (metric_date)
