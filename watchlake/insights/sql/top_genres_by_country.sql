WITH located AS (
    SELECT country_name, user_key, content_key,
           count(*) OVER (PARTITION BY country_name) AS country_views
    FROM silver_sessions JOIN silver_users USING (user_key)
)
SELECT country_name,
       row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, genre_name)::INT
           AS rank_no,
       genre_name, count(*) AS total_views, count(DISTINCT user_key) AS unique_viewers,
       round((100 * count(*) * 1000)::BIGINT // country_views * 0.001, 2)::DECIMAL(5, 2)
           AS share_pct
FROM located JOIN silver_content_genres USING (content_key)
GROUP BY country_name, genre_name, country_views
QUALIFY rank_no <= 3
