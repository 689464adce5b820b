WITH members AS (
    SELECT user_key, date_trunc('month', registration_ts)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', registration_ts)) AS cohort_users
    FROM silver_users
    WHERE registration_ts IS NOT NULL
), months AS (
    SELECT cohort_month, date_trunc('month', start_ts)::DATE AS activity_month, cohort_users, user_key
    FROM members JOIN silver_sessions USING (user_key)
    WHERE activity_month >= cohort_month
    UNION ALL
    SELECT cohort_month, cohort_month, cohort_users, NULL FROM members
)
SELECT cohort_month, activity_month,
       date_diff('month', cohort_month, activity_month)::INT AS months_since_registration,
       cohort_users, count(DISTINCT user_key) AS active_users,
       round(100 * active_users * 1000 // cohort_users * 0.001, 2)::DECIMAL(5, 2) AS retention_pct
FROM months
GROUP BY cohort_month, activity_month, cohort_users
