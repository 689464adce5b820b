SELECT row_number() OVER (
           ORDER BY click_through_rate_pct DESC, total_impressions DESC, advertiser)::INT
           AS rank_no,
       * EXCLUDE (campaign_start_date, campaign_end_date, total_ad_time_seconds),
       round((total_ad_time_seconds * 1000)::BIGINT // 60 * 0.001, 2)::DECIMAL(18, 2)
           AS total_ad_time_minutes
FROM view_campaign_performance
WHERE total_impressions > 0
