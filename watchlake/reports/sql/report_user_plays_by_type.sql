SELECT user_key, content_type, user_name, count(*) AS total_plays,
       round((sum(completion_percentage) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate,
       sum(session_duration_minutes)::DECIMAL(18, 2) AS total_minutes
FROM view_playback_history
GROUP BY ALL
