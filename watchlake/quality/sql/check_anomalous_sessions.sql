SELECT raw_log_id, user_key, content_key, start_ts, end_ts,
       round((duration_seconds * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS duration_minutes,
       watched_pct
FROM silver_sessions
WHERE duration_seconds NOT BETWEEN 10 AND 18000
