-- Each content's sessions added up, with the true seconds and those of a multiplying join.
WITH played AS (
    SELECT content_key, count(user_key) AS total_views, count(DISTINCT user_key) AS unique_viewers,
           round((sum(watched_pct) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
               AS avg_completion_rate,
           sum(duration_seconds) AS seconds
    FROM silver_content LEFT JOIN silver_sessions USING (content_key)
    GROUP BY ALL
)
SELECT played.*, sum(seconds) AS compat_seconds,
       string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artists_directors
FROM played
LEFT JOIN silver_content_genres USING (content_key)
LEFT JOIN silver_content_artists USING (content_key)
GROUP BY ALL
