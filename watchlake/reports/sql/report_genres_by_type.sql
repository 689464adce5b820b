SELECT row_number() OVER (
           ORDER BY total_views DESC, seconds DESC NULLS FIRST, genre_name, content_type)::INT
           AS rank_no,
       genre_name, content_type, total_content_items, total_views, unique_viewers,
       round((seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS total_hours,
       avg_completion_rate,
       round((total_views * 1000)::BIGINT // total_content_items * 0.001, 2)::DECIMAL(18, 2)
           AS avg_views_per_content
FROM genre_audience
WHERE total_views > 0
