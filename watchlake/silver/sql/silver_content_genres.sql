SELECT DISTINCT content_key, genre_name, source_content_id
FROM silver_content JOIN listed_genres USING (source_content_id)
