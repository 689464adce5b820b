WITH RECURSIVE walks AS (
    SELECT genre_id, genre_name, [genre_id] AS chain, genre_name AS path, parent_genre_id AS next_id
    FROM genre_tree
    UNION ALL
    SELECT walks.genre_id, walks.genre_name, list_append(chain, above.genre_id),
           above.genre_name || ' > ' || path, above.parent_genre_id
    FROM walks JOIN genre_tree above ON above.genre_id = next_id
    WHERE NOT list_contains(chain, next_id)
), chains AS (
    FROM walks QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY genre_id)
), entries AS (
    FROM chains QUALIFY genre_id = min(genre_id) OVER (PARTITION BY genre_name)
), placed AS (
    SELECT DISTINCT content_key, unnest(chain) AS genre_id
    FROM silver_content_genres JOIN entries USING (genre_name)
)
SELECT genre_id, genre_name, path AS genre_path, len(chain)::INT AS depth,
       coalesce(list_contains(chain, next_id), false) AS reaches_cycle,
       count(DISTINCT content_key) AS total_contents, count(user_key) AS total_views,
       count(DISTINCT user_key) AS unique_viewers
FROM chains LEFT JOIN placed USING (genre_id) LEFT JOIN silver_sessions USING (content_key)
GROUP BY ALL
