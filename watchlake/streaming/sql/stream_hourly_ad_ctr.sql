SELECT ad_id, date_trunc('hour', impression_ts) AS hour_start, count(*) AS total_impressions,
       count(*) FILTER (clicked) AS total_clicks,
       round((100 * count_if(clicked) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(5, 2)
           AS ctr_percentage
FROM timed_impressions
GROUP BY ALL
