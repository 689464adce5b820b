SELECT user_key, full_name, email, country_name, plan_name, active, changed_at AS updated_at
FROM user_versions
QUALIFY version = max(version) OVER (PARTITION BY user_key) AND NOT is_deleted
