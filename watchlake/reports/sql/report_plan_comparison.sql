SELECT plan_name AS current_plan_name, count(DISTINCT user_key) AS total_users,
       round((sum(total_duration_minutes) * 1000)::BIGINT
             // (60 * count(total_duration_minutes)) * 0.001, 2)::DECIMAL(18, 2) AS avg_hours,
       round((sum(total_sessions) * 1000)::BIGINT // count(content_key) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_sessions,
       round((sum(avg_completion_rate) * 1000)::BIGINT // count(content_key) * 0.001, 2)
           ::DECIMAL(5, 2) AS avg_completion_rate
FROM silver_users LEFT JOIN fact_user_activity USING (user_key)
WHERE plan_name IS NOT NULL
GROUP BY ALL
