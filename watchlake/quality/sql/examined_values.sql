-- Every value that can make its row unfit: how it is read, and whether it may be null.
WITH listed(table_name, raw_row_id, cell) AS (
    SELECT 'user_registrations', raw_id, unnest([
        ['nombre', 'text', 'required', nombre],
        ['email', 'text', 'required', email],
        ['fecha_registro', 'time', 'optional', fecha_registro]])
    FROM user_registrations WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'raw_catalog_data', raw_catalog_id, unnest([
        ['titulo', 'text', 'required', titulo],
        ['tipo', 'text', 'required', tipo],
        ['anio', 'year', 'optional', anio],
        ['duracion', 'duration', 'optional', duracion]])
    FROM raw_catalog_data WHERE content_id IS NOT NULL
    UNION ALL
    SELECT 'raw_streaming_logs', raw_log_id, unnest([
        ['timestamp_inicio', 'time', 'required', timestamp_inicio],
        ['timestamp_fin', 'time', 'optional', timestamp_fin],
        ['tiempo_visto_pct', 'percentage', 'optional', tiempo_visto_pct]])
    FROM raw_streaming_logs WHERE user_id IS NOT NULL AND content_id IS NOT NULL
    UNION ALL
    SELECT 'raw_subscription_data', raw_subscription_id, unnest([
        ['start_date', 'time', 'required', start_date],
        ['end_date', 'time', 'optional', end_date],
        ['payment_status', 'text', 'required', payment_status],
        ['payment_amount', 'amount', 'optional', payment_amount]])
    FROM raw_subscription_data WHERE subscription_id IS NOT NULL
    UNION ALL
    SELECT 'raw_ad_impressions', raw_impression_id, unnest([
        ['impression_time', 'time', 'required', impression_time],
        ['metadata_raw', 'metadata', 'optional', metadata_raw]])
    FROM raw_ad_impressions WHERE ad_id IS NOT NULL
)
SELECT table_name, raw_row_id, cell[1] AS column_name, cell[2] AS kind,
       cell[3] = 'required' AS required, cell[4] AS raw_value
FROM listed
