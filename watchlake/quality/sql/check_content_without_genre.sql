SELECT content_key, title, content_type, release_year
FROM dim_content
WHERE genres_list IS NULL
