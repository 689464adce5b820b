WITH raw_rows(load_name, table_name, raw_row_id, identified, loss) AS (
    SELECT 'users', 'user_registrations', raw_id, user_id IS NOT NULL,
           if(raw_id IN (SELECT user_key FROM silver_users), NULL, 'duplicate_email')
    FROM user_registrations
    UNION ALL
    SELECT 'content', 'raw_catalog_data', raw_catalog_id, content_id IS NOT NULL, NULL
    FROM raw_catalog_data
    UNION ALL
    SELECT 'sessions', 'raw_streaming_logs', raw_log_id, user_id || content_id IS NOT NULL, CASE
        WHEN user_id NOT IN (SELECT source_user_id FROM silver_users) THEN 'unknown_user'
        WHEN content_id NOT IN (SELECT source_content_id FROM silver_content) THEN 'unknown_content'
        END
    FROM raw_streaming_logs
    UNION ALL
    SELECT 'subscriptions', 'raw_subscription_data', raw_subscription_id,
           subscription_id IS NOT NULL, CASE
        WHEN (user_id IN (SELECT source_user_id FROM silver_users)) IS NOT TRUE THEN 'unknown_user'
        WHEN (trim(plan_type, ' ') IN (SELECT plan_name FROM known_plans)) IS NOT TRUE
            THEN 'unknown_plan'
        END
    FROM raw_subscription_data
    UNION ALL
    SELECT 'ad_impressions', 'raw_ad_impressions', raw_impression_id, ad_id IS NOT NULL, NULL
    FROM raw_ad_impressions
), fact_rows(load_name, moment) AS (
    SELECT unnest(['fact_user_activity', 'fact_content_popularity']), start_ts FROM silver_sessions
    UNION ALL
    SELECT 'fact_ad_performance', impression_ts FROM silver_ad_impressions
), quarantined AS (
    SELECT DISTINCT table_name, raw_row_id, 'quarantined' AS verdict FROM quarantine_bad_rows
)
SELECT load_name, if(identified, coalesce(verdict, loss, 'loaded'), 'no_identifier') AS outcome,
       count(*) AS row_count
FROM raw_rows LEFT JOIN quarantined USING (table_name, raw_row_id)
GROUP BY ALL
UNION ALL
SELECT load_name, if(year(moment) BETWEEN 2024 AND 2026, 'loaded', 'outside_calendar'), count(*)
FROM fact_rows
GROUP BY ALL
