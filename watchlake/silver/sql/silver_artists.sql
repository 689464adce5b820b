WITH videos AS (SELECT director_artista AS credits FROM raw_catalog_data WHERE tipo = 'video')
SELECT artist_name, if(count(credits) > 0, 'director', 'artista') AS role_type
FROM (SELECT DISTINCT artist_name FROM listed_artists)
LEFT JOIN videos ON contains(credits, artist_name)
GROUP BY artist_name
