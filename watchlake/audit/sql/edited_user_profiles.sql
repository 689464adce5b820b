WITH playback AS (
    SELECT user_key, max(start_ts) AS latest, count(*) AS sessions, sum(duration_seconds) AS seconds
    FROM silver_sessions GROUP BY ALL
), running AS (
    SELECT source_user_id, payment_status, start_date, end_date
    FROM apply_subscription_edits WHERE payment_status = 'active'
)
SELECT user_key, full_name, email, country_name, iso_code AS country_code, region,
       plan_name AS subscription_plan, plan_price, payment_status AS subscription_status,
       start_date AS subscription_start_date, end_date AS subscription_end_date, registration_ts,
       active AS is_active, latest AS last_activity_ts, coalesce(sessions, 0) AS total_sessions,
       seconds::DOUBLE / 60 AS total_watch_time_minutes,
       round((seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS total_watch_time_hours,
       sum(seconds)::DOUBLE / 60 AS compat_watch_time_minutes
FROM apply_user_edits
LEFT JOIN (SELECT user_key, source_user_id, registration_ts FROM silver_users) USING (user_key)
LEFT JOIN known_countries USING (country_name)
LEFT JOIN known_plans USING (plan_name)
LEFT JOIN playback USING (user_key)
LEFT JOIN running USING (source_user_id)
GROUP BY ALL
