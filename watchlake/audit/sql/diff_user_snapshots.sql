WITH images AS (
    SELECT user_key, version, changed_at,
           if(is_deleted, NULL, struct_pack(full_name, email, country_name, plan_name, active))
               AS image
    FROM user_versions
), compared AS (
    SELECT user_key,
           last(image ORDER BY version) FILTER (version = 0 OR changed_at < TIMESTAMP '2024-09-01')
               AS was,
           last(image ORDER BY version) AS became
    FROM images
    GROUP BY user_key
)
SELECT user_key,
       CASE WHEN was IS NULL THEN 'INSERT' WHEN became IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS operation_type,
       was.full_name AS old_full_name, was.email AS old_email,
       was.country_name AS old_country_name, was.plan_name AS old_plan_name,
       was.active AS old_active,
       became.full_name AS new_full_name, became.email AS new_email,
       became.country_name AS new_country_name, became.plan_name AS new_plan_name,
       became.active AS new_active
FROM compared
WHERE was IS DISTINCT FROM became
