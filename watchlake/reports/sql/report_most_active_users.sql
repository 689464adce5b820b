SELECT row_number() OVER (ORDER BY seconds DESC NULLS LAST, user_key)::INT AS rank_no, user_key,
       full_name, email, country_name, plan_name, activity_month, total_sessions,
       unique_content_watched,
       round((seconds * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS hours_watched,
       avg_completion_rate, completed_content_count
FROM user_months JOIN silver_users USING (user_key)
WHERE activity_month = DATE '2024-09-01'
QUALIFY rank_no <= 10
