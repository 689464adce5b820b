-- Contents and sessions added up per genre and content type, with exact seconds.
SELECT genre_name, content_type, count(DISTINCT content_key) AS total_content_items,
       count(user_key) AS total_views, count(DISTINCT user_key) AS unique_viewers,
       sum(duration_seconds) AS seconds,
       round((sum(watched_pct) * 1000)::BIGINT // count(user_key) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate
FROM silver_content_genres
JOIN silver_content USING (content_key)
LEFT JOIN silver_sessions USING (content_key)
GROUP BY ALL
