SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date_coverage)),
    ('dim_time_of_day', 24),
    ('dim_users', (SELECT count(*) FROM dim_users)),
    ('dim_content', (SELECT count(*) FROM dim_content)),
    ('dim_devices', (SELECT count(*) FROM dim_devices)),
    ('dim_genres', (SELECT count(*) FROM dim_genres)),
    ('fact_user_activity', (SELECT count(*) FROM fact_user_activity)),
    ('fact_content_popularity', (SELECT count(*) FROM fact_content_popularity)),
    ('fact_ad_performance', (SELECT count(*) FROM fact_ad_performance))
) AS counts(table_name, row_count)
