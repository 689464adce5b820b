SELECT raw_impression_id, source_ad_id, advertiser, ad_duration_seconds, viewer.user_key,
       played.content_key, raw_log_id, instant AS impression_ts,
       trim(r.ad_placement, ' ') AS ad_placement, flags.clicked
FROM raw_ad_impressions r
ANTI JOIN quarantine_bad_rows
    ON table_name = 'raw_ad_impressions' AND raw_row_id = raw_impression_id
JOIN silver_ads ON source_ad_id = ad_id
JOIN readable_times shown ON shown.raw_text = impression_time
JOIN parse_click_flags flags ON flags.raw_text IS NOT DISTINCT FROM r.clicked
LEFT JOIN silver_users viewer ON source_user_id = user_id
LEFT JOIN silver_content played ON source_content_id = content_id
LEFT JOIN silver_sessions running
    ON running.user_key = viewer.user_key AND running.content_key = played.content_key
    AND instant BETWEEN start_ts AND coalesce(end_ts, 'infinity')
