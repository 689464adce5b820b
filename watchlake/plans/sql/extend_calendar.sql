WITH activity AS (
    SELECT start_ts::DATE AS day, count(*) AS events,
           count(DISTINCT (user_key, content_key, device_type, hour(start_ts))) AS fact_rows
    FROM silver_sessions GROUP BY ALL
), popularity AS (
    SELECT start_ts::DATE AS day, count(*) AS events,
           count(DISTINCT (content_key, genre_name)) AS fact_rows
    FROM silver_sessions LEFT JOIN silver_content_genres USING (content_key) GROUP BY ALL
), advertising AS (
    SELECT impression_ts::DATE AS day, count(*) AS events,
           count(DISTINCT (source_ad_id, advertiser, ad_duration_seconds, content_key)) AS fact_rows
    FROM silver_ad_impressions GROUP BY ALL
), days AS (
    SELECT range::DATE AS day FROM range(DATE '2023-01-01', DATE '2032-01-01', INTERVAL 1 DAY)
)
SELECT day AS full_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month, rpad(monthname(day), 9, ' ') AS month_name,
       week(day)::INT AS week, dayofmonth(day)::INT AS day_of_month,
       dayofweek(day)::INT AS day_of_week, rpad(dayname(day), 9, ' ') AS day_name,
       dayname(day) IN ('Saturday', 'Sunday') AS is_weekend, false AS is_holiday,
       if(year(day) BETWEEN 2024 AND 2026, 1, 2) AS added_in_run,
       coalesce(activity.fact_rows, 0) AS activity_rows,
       coalesce(popularity.fact_rows, 0) AS popularity_rows,
       coalesce(advertising.fact_rows, 0) AS ad_rows,
       coalesce(activity.events, 0) AS total_sessions,
       coalesce(popularity.events, 0) AS total_views,
       coalesce(advertising.events, 0) AS total_impressions
FROM days
LEFT JOIN activity USING (day)
LEFT JOIN popularity USING (day)
LEFT JOIN advertising USING (day)
