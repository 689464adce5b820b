WITH first_run AS (
    SELECT user_key, full_name, email, country_name, plan_name, active, 1 AS run,
           max(start_ts)::DATE AS last_activity_date
    FROM silver_users LEFT JOIN early_sessions USING (user_key) GROUP BY ALL
), second_run AS (
    SELECT user_key, full_name, email, country_name, plan_name, active, 2 AS run,
           max(start_ts)::DATE AS last_activity_date
    FROM apply_user_edits LEFT JOIN silver_sessions USING (user_key) GROUP BY ALL
)
SELECT user_key, last(full_name ORDER BY run) AS full_name, last(email ORDER BY run) AS email,
       last(country_name ORDER BY run) AS country_name,
       first(iso_code ORDER BY run) AS country_iso_code, first(region ORDER BY run) AS region,
       last(plan_name ORDER BY run) AS current_plan_name,
       first(plan_price ORDER BY run) AS current_plan_price,
       first(active ORDER BY run) AS is_active,
       last(last_activity_date ORDER BY run) AS last_activity_date,
       min(run) AS created_run, max(run) AS updated_run
FROM (FROM first_run UNION ALL FROM second_run)
LEFT JOIN known_countries USING (country_name)
LEFT JOIN known_plans USING (plan_name)
GROUP BY user_key
