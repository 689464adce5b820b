SELECT * EXCLUDE (full_name, email, country_name, plan_name),
       activity_month IN (
           SELECT date_trunc('month', start_ts)::DATE
           FROM silver_sessions ANTI JOIN early_sessions USING (raw_log_id)) AS month_refreshed
FROM monthly_user_activity
