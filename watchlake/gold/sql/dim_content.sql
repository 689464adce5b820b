WITH genres AS (
    SELECT content_key, list_sort(list(genre_name)) AS names
    FROM silver_content_genres GROUP BY ALL
), artists AS (
    SELECT content_key, list_sort(list(artist_name)) AS names
    FROM silver_content_artists GROUP BY ALL
)
SELECT silver_content.*,
       array_to_string(genres.names, ', ') AS genres_list, genres.names[1] AS primary_genre,
       array_to_string(artists.names, ', ') AS artists_list, artists.names[1] AS primary_artist
FROM silver_content LEFT JOIN genres USING (content_key) LEFT JOIN artists USING (content_key)
