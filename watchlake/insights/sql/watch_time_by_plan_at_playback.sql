WITH held AS (
    SELECT played.user_key, start_ts, duration_seconds, plan_name
    FROM silver_sessions played
    JOIN user_versions states
        ON states.user_key = played.user_key AND coalesce(changed_at, '-infinity') <= start_ts
    QUALIFY version = max(version) OVER (PARTITION BY raw_log_id, played.user_key, content_key)
)
SELECT date_trunc('month', start_ts)::DATE AS activity_month, plan_name, count(*) AS total_sessions,
       count(DISTINCT user_key) AS unique_users, sum(duration_seconds)::DOUBLE / 3600 AS total_hours
FROM held
GROUP BY ALL
