SELECT user_key, activity_month, total_sessions, unique_content_watched,
       round((seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS hours_watched,
       avg_completion_rate, completed_content_count
FROM user_months
WHERE activity_month >= DATE '2024-03-01'
