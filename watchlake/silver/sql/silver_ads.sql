SELECT DISTINCT ad_id AS source_ad_id, advertiser, ad_duration_seconds,
       'Anuncio ' || ad_id AS title, 'Campaña ' || advertiser AS campaign_name
FROM raw_ad_impressions LEFT JOIN ad_metadata_fields USING (metadata_raw)
WHERE ad_id IS NOT NULL AND bad_duration IS NOT TRUE
