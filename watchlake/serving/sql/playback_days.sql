-- Sessions added up per day, with exact seconds.
SELECT start_ts::DATE AS metric_date, count(DISTINCT user_key) AS daily_active_users,
       count(*) AS total_sessions, count(DISTINCT content_key) AS unique_content_played,
       sum(duration_seconds)::DOUBLE / 3600 AS total_hours_streamed,
       round((sum(watched_pct) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate,
       count(*) FILTER (watched_pct >= 90) AS completed_sessions, sum(duration_seconds) AS seconds
FROM silver_sessions
GROUP BY ALL
