-- Every impression with an ad and a readable time, whatever its metadata says.
SELECT raw_impression_id, ad_id, user_id, content_id, instant AS impression_ts, flags.clicked
FROM raw_ad_impressions r
JOIN readable_times shown ON shown.raw_text = impression_time
JOIN parse_click_flags flags ON flags.raw_text IS NOT DISTINCT FROM r.clicked
WHERE ad_id IS NOT NULL
