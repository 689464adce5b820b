-- Each piece of each catalog row's credits.
SELECT raw_catalog_id, content_id AS source_content_id, tipo, trim(piece, ' ') AS artist_name
FROM (SELECT *, unnest(string_split(director_artista, ',')) AS piece FROM raw_catalog_data)
WHERE artist_name <> ''
