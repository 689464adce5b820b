SELECT user_key, content_key, device_type, start_ts::DATE AS activity_date,
       hour(start_ts)::INT AS activity_hour, count(*) AS total_sessions,
       sum(duration_seconds)::DECIMAL(18, 2) AS total_duration_seconds,
       round((sum(duration_seconds) * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS total_duration_minutes,
       count(*) FILTER (watched_pct >= 90) AS completed_content_count,
       round((sum(watched_pct) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate
FROM silver_sessions
WHERE year(start_ts) BETWEEN 2024 AND 2026
GROUP BY ALL
