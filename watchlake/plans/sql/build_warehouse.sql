SELECT * FROM (VALUES
    ('bronze', 'user_registrations', (SELECT count(*) FROM user_registrations), 1),
    ('bronze', 'raw_catalog_data', (SELECT count(*) FROM raw_catalog_data), 1),
    ('bronze', 'raw_streaming_logs', (SELECT count(*) FROM raw_streaming_logs), 1),
    ('bronze', 'raw_ad_impressions', (SELECT count(*) FROM raw_ad_impressions), 1),
    ('bronze', 'raw_subscription_data', (SELECT count(*) FROM raw_subscription_data), 1),
    ('view', 'view_user_profile', (SELECT count(*) FROM view_user_profile), 2),
    ('view', 'view_content_catalog', (SELECT count(*) FROM view_content_catalog), 2),
    ('view', 'view_playback_history', (SELECT count(*) FROM view_playback_history), 2),
    ('view', 'view_playlist_details', (SELECT count(*) FROM view_playlist_details), 2),
    ('view', 'view_campaign_performance', (SELECT count(*) FROM view_campaign_performance), 2),
    ('aggregate', 'monthly_user_activity', (SELECT count(*) FROM monthly_user_activity), 2),
    ('aggregate', 'content_popularity_by_genre',
        (SELECT count(*) FROM content_popularity_by_genre), 2),
    ('aggregate', 'ad_performance_metrics', (SELECT count(*) FROM ad_performance_metrics), 2),
    ('aggregate', 'daily_platform_metrics', (SELECT count(*) FROM daily_platform_metrics), 2)
) AS objects(layer, object_name, row_count, finished_in_run)
UNION ALL SELECT 'silver', table_name, row_count, 1 FROM load_silver_layer
UNION ALL SELECT 'gold', table_name, row_count, 2 FROM load_gold_layer
