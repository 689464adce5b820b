SELECT DISTINCT content_key, artist_name,
       if(tipo = 'video', 'Director', 'Artista') AS role_description, source_content_id
FROM silver_content JOIN listed_artists USING (source_content_id)
