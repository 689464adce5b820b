WITH active AS (
    SELECT DISTINCT user_key, start_ts::DATE AS day FROM silver_sessions
), counted AS (
    SELECT metric_date,
           count(DISTINCT user_key) FILTER (day = metric_date) AS daily_active_users,
           count(DISTINCT user_key) FILTER (day >= metric_date - 6) AS weekly_active_users,
           count(DISTINCT user_key) AS monthly_active_users
    FROM (SELECT DISTINCT day AS metric_date FROM active)
    JOIN active ON day BETWEEN metric_date - 29 AND metric_date
    GROUP BY ALL
)
SELECT *, round((100 * daily_active_users * 1000)::BIGINT // monthly_active_users * 0.001, 2)
              ::DECIMAL(5, 2) AS stickiness_pct
FROM counted
