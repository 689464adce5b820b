SELECT row_number() OVER (
           ORDER BY total_items DESC, total_duration_minutes DESC NULLS FIRST, playlist_id)::INT
           AS rank_no,
       playlist_id, user_name, playlist_name, total_items,
       round((total_duration_minutes * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS total_duration_hours,
       playlist_created_at
FROM view_playlist_details
WHERE total_items > 0
QUALIFY rank_no <= 10
