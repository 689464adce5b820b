SELECT device_type, count(DISTINCT user_key) AS unique_users, count(*) AS total_sessions,
       round((sum(watched_pct) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate
FROM silver_sessions
GROUP BY ALL
