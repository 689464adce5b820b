SELECT user_key, source_user_id, full_name, email, country_name, iso_code AS country_iso_code,
       region, plan_name AS current_plan_name, plan_price AS current_plan_price,
       registration_ts::DATE AS registration_date, active AS is_active,
       max(start_ts)::DATE AS last_activity_date
FROM silver_users
LEFT JOIN known_countries USING (country_name)
LEFT JOIN silver_sessions USING (user_key)
GROUP BY ALL
