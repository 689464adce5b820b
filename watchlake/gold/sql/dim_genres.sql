SELECT DISTINCT ON (listed.genre_name) listed.genre_name, parent.genre_name AS parent_genre_name,
       coalesce(parent.genre_name || ' > ', '') || listed.genre_name AS genre_hierarchy
FROM listed_genres listed
LEFT JOIN genre_tree entry ON entry.genre_name = listed.genre_name
LEFT JOIN genre_tree parent ON parent.genre_id = entry.parent_genre_id
ORDER BY listed.genre_name, entry.genre_id
