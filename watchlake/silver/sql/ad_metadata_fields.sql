-- What each distinct, well-formed metadata text says about the ad. Of repeated fields the last counts.
WITH documents AS MATERIALIZED (
    SELECT DISTINCT metadata_raw FROM raw_ad_impressions WHERE json_valid(metadata_raw)
), members AS (
    SELECT metadata_raw,
           last(value ORDER BY id) FILTER (key = 'advertiser') AS named,
           last(value ORDER BY id) FILTER (key = 'ad_duration_sec') AS length
    FROM documents, json_each(metadata_raw)
    GROUP BY metadata_raw
), fields AS (
    SELECT metadata_raw, json_extract_string(named, '$') AS advertiser,
           json_extract_string(length, '$') AS length_text,
           CASE WHEN json_type(length) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(length_text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN round(try_cast(length_text AS DECIMAL(38, 20)), 2) END AS seconds
    FROM members
)
SELECT metadata_raw, advertiser,
       if(abs(seconds) < 100000000, seconds, NULL)::DECIMAL(10, 2) AS ad_duration_seconds,
       length_text IS NOT NULL AND ad_duration_seconds IS NULL AS bad_duration
FROM fields
