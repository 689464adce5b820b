WITH held(check_name, key_value) AS (
    SELECT 'registration_email', lower(trim(email, ' ')) FROM user_registrations
    UNION ALL SELECT 'user_source_id', source_user_id FROM silver_users
    UNION ALL SELECT 'content_source_id', source_content_id FROM silver_content
    UNION ALL SELECT 'ad_source_id', source_ad_id FROM silver_ads
    UNION ALL SELECT 'subscription_source_id', subscription_id FROM raw_subscription_data
)
SELECT check_name, key_value, count(*) AS row_count
FROM held
GROUP BY ALL
HAVING count(key_value) > 1
