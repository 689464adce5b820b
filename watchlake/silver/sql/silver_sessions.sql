SELECT raw_log_id, user_key, content_key, trim(dispositivo, ' ') AS device_type,
       began.instant AS start_ts, ended.instant AS end_ts,
       round((epoch_us(ended.as_written) - epoch_us(began.as_written)) * 0.000001, 2)
           ::DECIMAL(18, 2) AS duration_seconds,
       watched_pct
FROM raw_streaming_logs
ANTI JOIN quarantine_bad_rows ON table_name = 'raw_streaming_logs' AND raw_row_id = raw_log_id
JOIN silver_users ON source_user_id = user_id
JOIN silver_content ON source_content_id = content_id
JOIN parse_percentages shares ON shares.raw_text IS NOT DISTINCT FROM tiempo_visto_pct
JOIN readable_times began ON began.raw_text = timestamp_inicio
LEFT JOIN readable_times ended ON ended.raw_text = timestamp_fin
