SELECT row_number() OVER (ORDER BY total_views DESC, unique_viewers DESC, content_key)::INT
           AS rank_no,
       content_key, title, content_type, genres_list AS genres, total_views, unique_viewers,
       avg_completion_rate,
       round((seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS total_watch_hours,
       round((compat_seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2)
           AS compat_watch_hours
FROM dim_content JOIN content_audience USING (content_key)
WHERE total_views > 0
QUALIFY rank_no <= 10
