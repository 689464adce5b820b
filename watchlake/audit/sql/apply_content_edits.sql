WITH states AS (
    SELECT content_key,
           title, content_type, release_year, duration_minutes,
           NULL::TIMESTAMP AS updated_at, NULL::BIGINT AS edit_id, 'LOAD' AS operation_type
    FROM silver_content
    UNION ALL
    SELECT content_key,
           new_title, new_content_type, new_release_year, new_duration_minutes,
           changed_at, edit_id, operation_type
    FROM audit_content_history
)
SELECT * EXCLUDE (edit_id, operation_type)
FROM states
QUALIFY operation_type <> 'DELETE' AND row_number() OVER (
    PARTITION BY content_key ORDER BY updated_at DESC NULLS LAST, edit_id DESC) = 1
