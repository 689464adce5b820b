SELECT DISTINCT trim(dispositivo, ' ') AS device_type, NULL::TEXT AS operating_system, CASE
    WHEN regexp_matches(lower(dispositivo), 'mobile|phone') THEN 'Mobile'
    WHEN regexp_matches(lower(dispositivo), 'tablet|ipad') THEN 'Tablet'
    WHEN regexp_matches(lower(dispositivo), 'tv|smart') THEN 'TV'
    WHEN regexp_matches(lower(dispositivo), 'web|browser') THEN 'Desktop'
    ELSE 'Other' END AS device_category
FROM raw_streaming_logs
WHERE dispositivo IS NOT NULL
