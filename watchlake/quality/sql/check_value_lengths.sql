WITH cleaned(check_name, max_length, raw_row_id, long_value) AS (
    SELECT 'content_type', 50, raw_catalog_id, lower(trim(tipo, ' ')) FROM raw_catalog_data
    UNION SELECT 'payment_status', 50, raw_subscription_id, lower(trim(payment_status, ' '))
          FROM raw_subscription_data
    UNION SELECT 'ad_placement', 50, raw_impression_id, trim(ad_placement, ' ')
          FROM raw_ad_impressions
    UNION SELECT 'genre_name', 200, raw_catalog_id, genre_name FROM listed_genres
    UNION SELECT 'artist_name', 300, raw_catalog_id, artist_name FROM listed_artists
    UNION SELECT 'campaign_name', 255, raw_impression_id, 'Campaña ' || advertiser
          FROM raw_ad_impressions JOIN ad_metadata_fields USING (metadata_raw)
)
SELECT check_name, long_value, length(long_value)::INT AS value_length, max_length,
       count(*) AS row_count
FROM cleaned
WHERE length(long_value) > max_length
GROUP BY ALL
