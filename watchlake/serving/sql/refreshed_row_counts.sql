-- The rows of each aggregate before and after a refresh. The time that it takes is open.
SELECT 'monthly_user_activity' AS aggregate_name,
       (SELECT count(DISTINCT (user_key, date_trunc('month', start_ts))) FROM early_sessions)
           AS rows_before,
       count(*) AS row_count, coalesce(sum(total_sessions), 0)::BIGINT AS measure_total
FROM monthly_user_activity
UNION ALL
SELECT 'content_popularity_by_genre', count(*), count(*), coalesce(sum(total_views), 0)::BIGINT
FROM content_popularity_by_genre
UNION ALL
SELECT 'ad_performance_metrics', (SELECT count(*) FROM early_ads), count(*),
       coalesce(sum(total_impressions), 0)::BIGINT
FROM ad_performance_metrics
UNION ALL
SELECT 'daily_platform_metrics', (SELECT count(DISTINCT start_ts::DATE) FROM early_sessions),
       count(*), coalesce(sum(total_sessions), 0)::BIGINT
FROM playback_days
