SELECT date_trunc('week', start_ts)::DATE AS week_start,
       count(DISTINCT (user_key, start_ts::DATE)) / count(DISTINCT start_ts::DATE)
           AS avg_daily_active_users,
       count(*) AS total_sessions,
       round((sum(duration_seconds) * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2)
           AS total_hours
FROM silver_sessions
WHERE start_ts >= TIMESTAMP '2024-09-02'
GROUP BY ALL
