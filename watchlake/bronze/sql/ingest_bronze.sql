WITH delivered(table_name, row_id, metadata_raw, arrived) AS (
    SELECT 'user_registrations', raw_id, metadata_raw, fecha_ingesta FROM user_registrations
    UNION ALL
    SELECT 'raw_catalog_data', raw_catalog_id, metadata_raw, fecha_ingesta FROM raw_catalog_data
    UNION ALL
    SELECT 'raw_streaming_logs', raw_log_id, metadata_raw, fecha_ingesta FROM raw_streaming_logs
    UNION ALL
    SELECT 'raw_ad_impressions', raw_impression_id, metadata_raw, fecha_ingesta
    FROM raw_ad_impressions
    UNION ALL
    SELECT 'raw_subscription_data', raw_subscription_id, metadata_raw, fecha_ingesta
    FROM raw_subscription_data
)
SELECT table_name, make_timestamp(epoch_us(arrived))::DATE AS ingest_date, count(*) AS row_count,
       min(row_id) AS min_row_id, max(row_id) AS max_row_id,
       count(metadata_raw) AS rows_with_metadata
FROM delivered
GROUP BY ALL
