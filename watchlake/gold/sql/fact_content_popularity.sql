SELECT content_key, genre_name, start_ts::DATE AS activity_date, count(*) AS total_views,
       count(DISTINCT user_key) AS unique_users,
       sum(duration_seconds)::DECIMAL(18, 2) AS total_watch_time_seconds,
       round((sum(duration_seconds) * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS total_watch_time_minutes,
       round((sum(watched_pct) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate,
       count(*) AS total_sessions
FROM silver_sessions LEFT JOIN silver_content_genres USING (content_key)
WHERE year(start_ts) BETWEEN 2024 AND 2026
GROUP BY ALL
