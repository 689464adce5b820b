WITH playbacks AS (
    SELECT raw_log_id, user_id, content_id, began.instant AS start_ts, ended.instant AS end_ts
    FROM raw_streaming_logs
    JOIN readable_times began ON began.raw_text = timestamp_inicio
    LEFT JOIN readable_times ended ON ended.raw_text = timestamp_fin
    WHERE timestamp_fin IS NULL OR ended.instant IS NOT NULL
)
SELECT raw_impression_id, raw_log_id, ad_id, shown.user_id, shown.content_id, impression_ts,
       start_ts, clicked
FROM timed_impressions shown
LEFT JOIN playbacks
    ON playbacks.user_id = shown.user_id AND playbacks.content_id = shown.content_id
    AND impression_ts BETWEEN start_ts AND start_ts + INTERVAL 18000 SECONDS
    AND impression_ts <= coalesce(end_ts, 'infinity')
