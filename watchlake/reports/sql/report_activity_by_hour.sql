SELECT activity_hour,
       CASE WHEN activity_hour < 6 THEN 'Madrugada' WHEN activity_hour < 12 THEN 'Mañana'
            WHEN activity_hour < 18 THEN 'Tarde' ELSE 'Noche' END AS time_period,
       activity_hour BETWEEN 8 AND 17 AS is_business_hours,
       count(DISTINCT user_key) AS unique_users, sum(total_sessions)::BIGINT AS total_sessions,
       round((sum(total_duration_minutes) * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS total_hours,
       round((sum(avg_completion_rate) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate
FROM fact_user_activity
GROUP BY activity_hour
