SELECT playback_days.* EXCLUDE (seconds), count(impression_ts) AS total_ad_impressions,
       count(*) FILTER (clicked) AS total_ad_clicks
FROM playback_days LEFT JOIN silver_ad_impressions ON impression_ts::DATE = metric_date
GROUP BY ALL
