SELECT content_type, sum(total_content_items)::BIGINT AS total_items,
       sum(total_views)::BIGINT AS total_views,
       sum(unique_viewers)::BIGINT AS summed_unique_viewers,
       round((sum(seconds) * 1000)::BIGINT // 3600 * 0.001, 2)::DECIMAL(18, 2) AS total_hours,
       round((sum(avg_completion_rate) * 1000)::BIGINT // count(avg_completion_rate) * 0.001, 2)
           ::DECIMAL(5, 2) AS avg_completion
FROM genre_audience
GROUP BY ALL
