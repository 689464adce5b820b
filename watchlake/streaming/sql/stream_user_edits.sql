SELECT user_key, full_name, email, country_name, plan_name, active, is_deleted,
       version AS effective_edits, changed_at AS updated_at
FROM user_versions
QUALIFY version = max(version) OVER (PARTITION BY user_key)
