-- The sessions after two loads, with the load that added each. Their assigned ids are open.
SELECT raw_log_id, user_key, content_key, start_ts, duration_seconds, watched_pct,
       if(logs.fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z'
          AND titles.fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z', 1, 2) AS load_run
FROM silver_sessions
JOIN raw_streaming_logs logs USING (raw_log_id)
JOIN raw_catalog_data titles ON raw_catalog_id = content_key
