SELECT raw_subscription_id, user_key, subscription_id AS source_subscription_id, source_user_id,
       plans.plan_name, began.as_written::DATE AS start_date, ended.as_written::DATE AS end_date,
       lower(trim(r.payment_status, ' ')) AS payment_status, amount AS payment_amount,
       upper(trim(r.currency, ' ')) AS currency
FROM raw_subscription_data r
ANTI JOIN quarantine_bad_rows
    ON table_name = 'raw_subscription_data' AND raw_row_id = raw_subscription_id
JOIN silver_users ON source_user_id = user_id
JOIN known_plans plans ON plans.plan_name = trim(plan_type, ' ')
JOIN parse_amounts paid ON paid.raw_text IS NOT DISTINCT FROM r.payment_amount
JOIN readable_times began ON began.raw_text = r.start_date
LEFT JOIN readable_times ended ON ended.raw_text = r.end_date
WHERE subscription_id IS NOT NULL
