SELECT playlist_id, user_key, full_name AS user_name, playlist_name,
       playlists.description AS playlist_description,
       make_timestamp(epoch_us(created_at)) AS playlist_created_at,
       count(item_position) AS total_items,
       string_agg(title, ' | ' ORDER BY item_position, title) AS content_titles,
       sum(duration_minutes)::DECIMAL(18, 2) AS total_duration_minutes
FROM playlists
JOIN silver_users USING (user_key)
LEFT JOIN playlist_items USING (playlist_id)
LEFT JOIN silver_content USING (content_key)
GROUP BY ALL
