SELECT raw_log_id, user_key, content_key, full_name AS user_name, email AS user_email,
       title AS content_title, content_type, duration_minutes AS content_duration_minutes,
       start_ts AS playback_start, end_ts AS playback_end,
       round((duration_seconds * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS session_duration_minutes,
       watched_pct AS completion_percentage, device_type, genres_list AS genres
FROM silver_sessions JOIN silver_users USING (user_key) JOIN dim_content USING (content_key)
