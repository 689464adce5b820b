SELECT * FROM (VALUES
    ('countries', (SELECT count(*) FROM silver_countries)),
    ('subscription_plans', (SELECT count(*) FROM known_plans)),
    ('users', (SELECT count(*) FROM silver_users)),
    ('subscriptions', (SELECT count(*) FROM silver_subscriptions)),
    ('content', (SELECT count(*) FROM silver_content)),
    ('genres', (SELECT count(*) FROM dim_genres)),
    ('artists_directors', (SELECT count(*) FROM silver_artists)),
    ('content_genres', (SELECT count(*) FROM silver_content_genres)),
    ('content_artists', (SELECT count(*) FROM silver_content_artists)),
    ('devices', (SELECT count(*) FROM dim_devices)),
    ('streaming_sessions', (SELECT count(*) FROM silver_sessions)),
    ('ad_campaigns', (SELECT count(*) FROM silver_ad_campaigns)),
    ('ads', (SELECT count(*) FROM silver_ads)),
    ('ad_impressions', (SELECT count(*) FROM silver_ad_impressions))
) AS counts(table_name, row_count)
