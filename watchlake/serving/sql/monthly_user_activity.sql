SELECT user_key, activity_month, full_name, email, country_name, plan_name, total_sessions,
       unique_content_watched, seconds::DOUBLE / 3600 AS total_hours_watched, avg_completion_rate,
       completed_content_count
FROM user_months JOIN silver_users USING (user_key)
