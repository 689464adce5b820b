SELECT country_name,
       row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, title, content_type)
           ::INT AS rank_no,
       title, content_type, count(*) AS total_views
FROM silver_sessions JOIN silver_users USING (user_key) JOIN silver_content USING (content_key)
WHERE year(start_ts) BETWEEN 2024 AND 2026
GROUP BY country_name, title, content_type
QUALIFY rank_no <= 3
