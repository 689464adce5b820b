-- The exact counts that the estimates of quarterly viewers must come close to.
WITH counted AS (
    SELECT start_ts, user_key, genre_name
    FROM silver_sessions JOIN silver_content_genres USING (content_key)
    UNION ALL
    SELECT start_ts, user_key, NULL FROM silver_sessions
)
SELECT year(start_ts)::INT AS year, quarter(start_ts)::INT AS quarter, genre_name,
       count(*) AS total_views, count(DISTINCT user_key) AS viewers
FROM counted
WHERE year(start_ts) BETWEEN 2024 AND 2026
GROUP BY ALL
