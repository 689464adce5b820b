-- The exact counts that the estimates of active users must come close to.
SELECT period_type, date_trunc(period_type, start_ts)::DATE AS period_start,
       count(*) AS total_sessions, count(DISTINCT user_key) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_type FROM silver_sessions)
GROUP BY ALL
