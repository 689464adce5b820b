SELECT metric_date, daily_active_users, total_sessions, unique_content_played,
       round((seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS hours_streamed,
       avg_completion_rate, completed_sessions, total_ad_impressions, total_ad_clicks,
       round((100 * total_ad_clicks * 1000)::BIGINT // greatest(total_ad_impressions, 1) * 0.001, 2)
           ::DECIMAL(5, 2) AS daily_ctr
FROM daily_platform_metrics
JOIN (SELECT metric_date, seconds FROM playback_days) USING (metric_date)
WHERE metric_date >= DATE '2024-09-23'
