-- Every readable time text of the inputs, with its clock reading and its instant.
WITH texts AS (
    SELECT fecha_registro AS raw_text FROM user_registrations
    UNION SELECT unnest([timestamp_inicio, timestamp_fin]) FROM raw_streaming_logs
    UNION SELECT impression_time FROM raw_ad_impressions
    UNION SELECT unnest([start_date, end_date]) FROM raw_subscription_data
), parts AS (
    SELECT raw_text, unnest(regexp_extract(
        trim(raw_text, ' '),
        '^(\d{4}-\d{2}-\d{2})(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(Z|[+-](?:0\d|1[0-5]):[0-5]\d)?)?$',
        ['day', 'clock', 'zone']))
    FROM texts
), readings AS (
    SELECT *, try_cast(trim(day || ' ' || clock) AS TIMESTAMP) AS as_written,
           if(length(zone) = 6,
              if(zone[1] = '-', -1, 1) * (60 * zone[2:3]::INT + zone[5:6]::INT), 0) AS minutes_ahead
    FROM parts
    WHERE day >= '0001'
)
SELECT raw_text, as_written, as_written - to_minutes(minutes_ahead) AS instant,
       CASE WHEN clock = '' THEN 'date' WHEN zone = '' THEN 'local' ELSE 'zoned' END AS form
FROM readings
WHERE as_written IS NOT NULL
