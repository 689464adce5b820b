-- Sessions added up per user and month, with exact seconds.
SELECT user_key, date_trunc('month', start_ts)::DATE AS activity_month, count(*) AS total_sessions,
       count(DISTINCT content_key) AS unique_content_watched, sum(duration_seconds) AS seconds,
       round((sum(watched_pct) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate,
       count(*) FILTER (watched_pct >= 90) AS completed_content_count
FROM silver_sessions
GROUP BY ALL
