-- The sessions whose log arrived before the cut.
SELECT silver_sessions.*
FROM silver_sessions JOIN raw_streaming_logs USING (raw_log_id)
WHERE fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z'
