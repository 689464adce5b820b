SELECT genre_name, content_type, total_content_items, total_views, unique_viewers,
       seconds::DOUBLE / 3600 AS total_hours_watched, avg_completion_rate
FROM genre_audience
