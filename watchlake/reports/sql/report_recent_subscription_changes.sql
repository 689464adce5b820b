SELECT edit_id, subscription_key, operation_type, old_payment_status AS previous_status,
       new_payment_status AS new_status, changed_by, changed_at
FROM audit_subscription_history
WHERE changed_at >= TIMESTAMP '2024-09-30'
