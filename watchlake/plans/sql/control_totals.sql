-- Every object of a built warehouse with its rows, its main measure and its distinct users added up.
WITH sums(object_name, measure_total, users_total) AS (
    SELECT 'ad_impressions',
           count(raw_log_id), NULL
    FROM silver_ad_impressions
    UNION ALL
    SELECT 'fact_user_activity',
           coalesce(sum(total_sessions), 0), NULL
    FROM fact_user_activity
    UNION ALL
    SELECT 'fact_content_popularity',
           coalesce(sum(total_sessions), 0), coalesce(sum(unique_users), 0)
    FROM fact_content_popularity
    UNION ALL
    SELECT 'fact_ad_performance',
           coalesce(sum(total_impressions), 0), coalesce(sum(unique_users), 0)
    FROM fact_ad_performance
    UNION ALL
    SELECT 'view_user_profile',
           coalesce(sum(total_sessions), 0), NULL
    FROM view_user_profile
    UNION ALL
    SELECT 'view_content_catalog',
           coalesce(sum(total_views), 0), coalesce(sum(unique_viewers), 0)
    FROM view_content_catalog
    UNION ALL
    SELECT 'view_playlist_details',
           coalesce(sum(total_items), 0), NULL
    FROM view_playlist_details
    UNION ALL
    SELECT 'view_campaign_performance',
           coalesce(sum(total_impressions), 0), coalesce(sum(unique_users_reached), 0)
    FROM view_campaign_performance
    UNION ALL
    SELECT 'monthly_user_activity',
           coalesce(sum(total_sessions), 0), NULL
    FROM monthly_user_activity
    UNION ALL
    SELECT 'content_popularity_by_genre',
           coalesce(sum(total_views), 0), coalesce(sum(unique_viewers), 0)
    FROM content_popularity_by_genre
    UNION ALL
    SELECT 'ad_performance_metrics',
           coalesce(sum(total_impressions), 0), coalesce(sum(unique_users_reached), 0)
    FROM ad_performance_metrics
    UNION ALL
    SELECT 'daily_platform_metrics',
           coalesce(sum(total_sessions), 0), coalesce(sum(daily_active_users), 0)
    FROM daily_platform_metrics
)
SELECT layer, object_name, row_count, measure_total::BIGINT AS measure_total,
       users_total::BIGINT AS users_total
FROM build_warehouse LEFT JOIN sums USING (object_name)
