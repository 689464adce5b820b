-- Runs the edits of each key one after the other, carrying the row along.
WITH RECURSIVE edits AS (
    SELECT user_key AS row_key, edit_id, operation_type, changed_by, changed_at,
           struct_pack(
               full_name, email, country_name, plan_name, active)
               AS sent,
           row_number() OVER (PARTITION BY user_key ORDER BY changed_at, edit_id) AS step
    FROM (SELECT DISTINCT * FROM user_edits)
), loaded AS (
    SELECT DISTINCT user_key AS row_key,
           struct_pack(
               full_name, email, country_name, plan_name, active)
               AS image
    FROM silver_users
), states AS (
    SELECT row_key, 0::BIGINT AS step, false AS applied, image AS was, image AS became
    FROM (SELECT DISTINCT row_key FROM edits) LEFT JOIN loaded USING (row_key)
    UNION ALL
    SELECT edits.row_key, edits.step,
           if(became IS NULL, operation_type = 'INSERT', operation_type IN ('UPDATE', 'DELETE'))
               AS applies,
           became, CASE WHEN NOT applies THEN became WHEN operation_type <> 'DELETE' THEN sent END
    FROM states JOIN edits ON edits.row_key = states.row_key AND edits.step = states.step + 1
)
SELECT edit_id, row_key AS user_key, operation_type,
       was.full_name AS old_full_name, was.email AS old_email,
       was.country_name AS old_country_name, was.plan_name AS old_plan_name,
       was.active AS old_active,
       became.full_name AS new_full_name, became.email AS new_email,
       became.country_name AS new_country_name, became.plan_name AS new_plan_name,
       became.active AS new_active,
       changed_by, make_timestamp(epoch_us(changed_at)) AS changed_at
FROM states JOIN edits USING (row_key, step)
WHERE applied
