-- Runs the edits of each key one after the other, carrying the row along.
WITH RECURSIVE edits AS (
    SELECT subscription_key AS row_key, edit_id, operation_type, changed_by, changed_at,
           struct_pack(
               source_user_id, plan_name, start_date, end_date, payment_status, payment_amount)
               AS sent,
           row_number() OVER (PARTITION BY subscription_key ORDER BY changed_at, edit_id) AS step
    FROM (SELECT DISTINCT * FROM subscription_edits)
), loaded AS (
    SELECT DISTINCT raw_subscription_id AS row_key,
           struct_pack(
               source_user_id, plan_name, start_date, end_date, payment_status, payment_amount)
               AS image
    FROM silver_subscriptions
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
SELECT edit_id, row_key AS subscription_key, operation_type,
       was.source_user_id AS old_source_user_id, was.plan_name AS old_plan_name,
       was.start_date AS old_start_date, was.end_date AS old_end_date,
       was.payment_status AS old_payment_status, was.payment_amount AS old_payment_amount,
       became.source_user_id AS new_source_user_id, became.plan_name AS new_plan_name,
       became.start_date AS new_start_date, became.end_date AS new_end_date,
       became.payment_status AS new_payment_status, became.payment_amount AS new_payment_amount,
       changed_by, make_timestamp(epoch_us(changed_at)) AS changed_at
FROM states JOIN edits USING (row_key, step)
WHERE applied
