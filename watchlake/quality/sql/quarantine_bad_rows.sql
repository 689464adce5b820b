WITH bad_texts(kind, raw_value, verdict) AS (
    SELECT 'duration', raw_text, outcome FROM parse_durations WHERE outcome = 'overflow'
    UNION SELECT 'percentage', raw_text, outcome FROM parse_percentages WHERE outcome = 'overflow'
    UNION SELECT 'amount', raw_text, outcome FROM parse_amounts WHERE outcome = 'overflow'
    UNION SELECT 'metadata', metadata_raw, 'unreadable' FROM ad_metadata_fields WHERE bad_duration
    UNION SELECT kind, raw_value, 'unreadable'
          FROM examined_values ANTI JOIN readable_times ON raw_value = raw_text WHERE kind = 'time'
    UNION SELECT 'year', anio, 'unreadable' FROM raw_catalog_data
          WHERE trim(anio, ' ') <> ''
            AND NOT (regexp_full_match(anio, ' *[+-]?\d+ *') AND try_cast(anio AS INT) IS NOT NULL)
)
SELECT table_name, raw_row_id, column_name, raw_value, coalesce(verdict, 'missing') AS reason
FROM examined_values LEFT JOIN bad_texts USING (kind, raw_value)
WHERE verdict IS NOT NULL OR (required AND raw_value IS NULL)
