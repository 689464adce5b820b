-- The ads known from the impressions that arrived before the cut.
SELECT DISTINCT ad_id AS source_ad_id, advertiser, ad_duration_seconds
FROM raw_ad_impressions LEFT JOIN ad_metadata_fields USING (metadata_raw)
WHERE ad_id IS NOT NULL AND bad_duration IS NOT TRUE
  AND fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z'
