-- Runs the edits of each key one after the other, carrying the row along.
WITH RECURSIVE edits AS (
    SELECT content_key AS row_key, edit_id, operation_type, changed_by, changed_at,
           struct_pack(
               title, content_type, release_year, duration_minutes)
               AS sent,
           row_number() OVER (PARTITION BY content_key ORDER BY changed_at, edit_id) AS step
    FROM (SELECT DISTINCT * FROM content_edits)
), loaded AS (
    SELECT DISTINCT content_key AS row_key,
           struct_pack(
               title, content_type, release_year, duration_minutes)
               AS image
    FROM silver_content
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
SELECT edit_id, row_key AS content_key, operation_type,
       was.title AS old_title, was.content_type AS old_content_type,
       was.release_year AS old_release_year, was.duration_minutes AS old_duration_minutes,
       became.title AS new_title, became.content_type AS new_content_type,
       became.release_year AS new_release_year, became.duration_minutes AS new_duration_minutes,
       changed_by, make_timestamp(epoch_us(changed_at)) AS changed_at
FROM states JOIN edits USING (row_key, step)
WHERE applied
