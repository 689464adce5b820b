-- Every state that a user has been in: as loaded, and after each change.
SELECT user_key, full_name, email, country_name, plan_name, active, false AS is_deleted,
       NULL::TIMESTAMP AS changed_at, 0::BIGINT AS version
FROM silver_users
UNION ALL
SELECT user_key, new_full_name, new_email, new_country_name, new_plan_name, new_active,
       operation_type = 'DELETE', changed_at,
       row_number() OVER (PARTITION BY user_key ORDER BY changed_at, edit_id)
FROM audit_user_history
