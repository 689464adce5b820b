SELECT * FROM (VALUES
    ('report_activity_by_hour', (SELECT count(*) FROM report_activity_by_hour)),
    ('report_ad_ctr_by_genre', (SELECT count(*) FROM report_ad_ctr_by_genre)),
    ('report_best_ads', (SELECT count(*) FROM report_best_ads)),
    ('report_campaign_ranking', (SELECT count(*) FROM report_campaign_ranking)),
    ('report_device_usage', (SELECT count(*) FROM report_device_usage)),
    ('report_genres_by_type', (SELECT count(*) FROM report_genres_by_type)),
    ('report_last_week_kpis', (SELECT count(*) FROM report_last_week_kpis)),
    ('report_latest_user_changes', (SELECT count(*) FROM report_latest_user_changes)),
    ('report_longest_playlists', (SELECT count(*) FROM report_longest_playlists)),
    ('report_most_active_users', (SELECT count(*) FROM report_most_active_users)),
    ('report_plan_comparison', (SELECT count(*) FROM report_plan_comparison)),
    ('report_platform_totals', (SELECT count(*) FROM report_platform_totals)),
    ('report_quarterly_popularity', (SELECT count(*) FROM report_quarterly_popularity)),
    ('report_recent_subscription_changes',
        (SELECT count(*) FROM report_recent_subscription_changes)),
    ('report_top_content', (SELECT count(*) FROM report_top_content)),
    ('report_top_content_by_country', (SELECT count(*) FROM report_top_content_by_country)),
    ('report_user_monthly_trend', (SELECT count(*) FROM report_user_monthly_trend)),
    ('report_user_plays_by_type', (SELECT count(*) FROM report_user_plays_by_type)),
    ('report_video_versus_music', (SELECT count(*) FROM report_video_versus_music)),
    ('report_weekend_versus_weekday', (SELECT count(*) FROM report_weekend_versus_weekday)),
    ('report_weekly_trend', (SELECT count(*) FROM report_weekly_trend)),
    ('check_content_without_genre', (SELECT count(*) FROM check_content_without_genre)),
    ('check_anomalous_sessions', (SELECT count(*) FROM check_anomalous_sessions))
) AS counts(report_name, row_count)
