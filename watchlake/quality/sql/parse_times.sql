WITH cells(table_name, column_name, raw_text) AS (
    SELECT 'user_registrations', 'fecha_registro', fecha_registro FROM user_registrations
    UNION ALL
    SELECT 'raw_streaming_logs', 'timestamp_inicio', timestamp_inicio FROM raw_streaming_logs
    UNION ALL
    SELECT 'raw_streaming_logs', 'timestamp_fin', timestamp_fin FROM raw_streaming_logs
    UNION ALL
    SELECT 'raw_ad_impressions', 'impression_time', impression_time FROM raw_ad_impressions
    UNION ALL
    SELECT 'raw_subscription_data', 'start_date', start_date FROM raw_subscription_data
    UNION ALL
    SELECT 'raw_subscription_data', 'end_date', end_date FROM raw_subscription_data
)
SELECT table_name, column_name,
       if(cells.raw_text IS NULL, 'missing', coalesce(form, 'unreadable')) AS outcome,
       count(*) AS row_count, min(instant) AS earliest, max(instant) AS latest
FROM cells LEFT JOIN readable_times USING (raw_text)
GROUP BY ALL
