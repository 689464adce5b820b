SELECT content_key, title, content_type, release_year, duration_minutes, genres_list AS genres,
       artists_directors, total_views, unique_viewers, avg_completion_rate,
       seconds::DOUBLE / 60 AS total_watch_time_minutes,
       compat_seconds::DOUBLE / 60 AS compat_watch_time_minutes
FROM dim_content JOIN content_audience USING (content_key)
