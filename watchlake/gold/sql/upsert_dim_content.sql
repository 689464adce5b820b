WITH early AS (
    SELECT raw_catalog_id FROM raw_catalog_data
    WHERE fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z'
), early_genres AS (
    SELECT source_content_id, min(genre_name) AS first_genre
    FROM listed_genres JOIN early USING (raw_catalog_id) GROUP BY ALL
), early_artists AS (
    SELECT source_content_id, min(artist_name) AS first_artist
    FROM listed_artists JOIN early USING (raw_catalog_id) GROUP BY ALL
), corrections AS (
    SELECT content_key, true AS corrected, last(new_title ORDER BY changed_at, edit_id) AS new_title
    FROM audit_content_history WHERE operation_type <> 'DELETE' GROUP BY content_key
)
SELECT content_key, source_content_id, if(corrected, new_title, title) AS title, content_type,
       genres_list, if(raw_catalog_id IS NULL, primary_genre, first_genre) AS primary_genre,
       artists_list, if(raw_catalog_id IS NULL, primary_artist, first_artist) AS primary_artist,
       if(raw_catalog_id IS NULL, 2, 1) AS created_run
FROM dim_content
LEFT JOIN early ON raw_catalog_id = content_key
LEFT JOIN early_genres USING (source_content_id)
LEFT JOIN early_artists USING (source_content_id)
LEFT JOIN corrections USING (content_key)
