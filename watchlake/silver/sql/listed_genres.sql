-- Each piece of each catalog row's genre list.
SELECT raw_catalog_id, content_id AS source_content_id, trim(piece, ' ') AS genre_name
FROM (SELECT *, unnest(string_split(genero, ',')) AS piece FROM raw_catalog_data)
WHERE genre_name <> ''
