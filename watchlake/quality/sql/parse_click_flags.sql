WITH ruled AS (
    SELECT clicked AS raw_text, CASE
        WHEN coalesce(trim(clicked, ' '), '') = '' THEN 'blank'
        WHEN lower(trim(clicked, ' ')) IN ('true', '1', 't', 'yes', 'y') THEN 'true'
        ELSE 'other' END AS outcome
    FROM raw_ad_impressions
)
SELECT raw_text, outcome, outcome = 'true' AS clicked, count(*) AS row_count
FROM ruled
GROUP BY ALL
