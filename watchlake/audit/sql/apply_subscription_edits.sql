WITH states AS (
    SELECT raw_subscription_id AS subscription_key,
           source_user_id, plan_name, start_date, end_date, payment_status, payment_amount,
           NULL::TIMESTAMP AS updated_at, NULL::BIGINT AS edit_id, 'LOAD' AS operation_type
    FROM silver_subscriptions
    UNION ALL
    SELECT subscription_key,
           new_source_user_id, new_plan_name, new_start_date, new_end_date,
           new_payment_status, new_payment_amount,
           changed_at, edit_id, operation_type
    FROM audit_subscription_history
)
SELECT * EXCLUDE (edit_id, operation_type)
FROM states
QUALIFY operation_type <> 'DELETE' AND row_number() OVER (
    PARTITION BY subscription_key ORDER BY updated_at DESC NULLS LAST, edit_id DESC) = 1
