SELECT year(activity_date)::INT AS year, quarter(activity_date)::INT AS quarter,
       count(DISTINCT content_key) AS contents_played, sum(total_views)::BIGINT AS total_views,
       sum(unique_users)::BIGINT AS summed_unique_users,
       round((sum(total_watch_time_minutes) * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS total_hours
FROM fact_content_popularity
GROUP BY ALL
