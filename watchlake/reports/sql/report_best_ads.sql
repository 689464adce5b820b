SELECT row_number() OVER (
           ORDER BY ctr_percentage DESC, total_impressions DESC, source_ad_id,
                    advertiser NULLS LAST, ad_duration_seconds NULLS LAST)::INT AS rank_no, *
FROM ad_performance_metrics
WHERE total_impressions > 0
QUALIFY rank_no <= 10
