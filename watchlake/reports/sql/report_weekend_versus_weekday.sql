SELECT isodow(activity_date) > 5 AS is_weekend,
       if(isodow(activity_date) > 5, 'Fin de Semana', 'Días Laborables') AS period_name,
       count(DISTINCT user_key) AS unique_users, sum(total_sessions)::BIGINT AS total_sessions,
       round((sum(total_duration_minutes) * 1000)::BIGINT
             // (60 * count(total_duration_minutes)) * 0.001, 2)::DECIMAL(18, 2) AS avg_hours,
       round((sum(avg_completion_rate) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS avg_completion_rate
FROM fact_user_activity
GROUP BY ALL
