WITH links(child_table, child_column, target, link) AS (
    SELECT 'raw_streaming_logs', 'user_id', 'account', user_id FROM raw_streaming_logs
    UNION ALL SELECT 'raw_streaming_logs', 'content_id', 'title', content_id FROM raw_streaming_logs
    UNION ALL SELECT 'raw_ad_impressions', 'user_id', 'account', user_id FROM raw_ad_impressions
    UNION ALL SELECT 'raw_ad_impressions', 'content_id', 'title', content_id FROM raw_ad_impressions
    UNION ALL
    SELECT 'raw_subscription_data', 'user_id', 'account', user_id FROM raw_subscription_data
    UNION ALL SELECT 'playlists', 'user_key', 'user', user_key::TEXT FROM playlists
    UNION ALL
    SELECT 'playlist_items', 'content_key', 'content', content_key::TEXT FROM playlist_items
    UNION ALL SELECT 'playlist_items', 'playlist_id', 'list', playlist_id::TEXT FROM playlist_items
    UNION ALL SELECT 'genre_tree', 'parent_genre_id', 'genre', parent_genre_id::TEXT FROM genre_tree
), parents(target, link, found) AS (
    SELECT 'account', source_user_id, true FROM silver_users
    UNION SELECT 'user', user_key::TEXT, true FROM silver_users
    UNION SELECT 'title', source_content_id, true FROM silver_content
    UNION SELECT 'content', content_key::TEXT, true FROM silver_content
    UNION SELECT 'list', playlist_id::TEXT, true FROM playlists
    UNION SELECT 'genre', genre_id::TEXT, true FROM genre_tree
), checked(child_table, child_column) AS (
    VALUES ('raw_streaming_logs', 'user_id'), ('raw_streaming_logs', 'content_id'),
           ('raw_ad_impressions', 'user_id'), ('raw_ad_impressions', 'content_id'),
           ('raw_subscription_data', 'user_id'), ('playlists', 'user_key'),
           ('playlist_items', 'content_key'), ('playlist_items', 'playlist_id'),
           ('genre_tree', 'parent_genre_id')
)
SELECT child_table, child_column, count(target) AS child_rows,
       count(target) - count(link) AS null_rows,
       count(link) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT link) FILTER (found IS NULL) AS missing_keys
FROM checked
LEFT JOIN links USING (child_table, child_column)
LEFT JOIN parents USING (target, link)
GROUP BY ALL
