WITH texts AS (
    SELECT duracion AS raw_text, count(*) AS row_count FROM raw_catalog_data GROUP BY ALL
), cleaned AS (
    SELECT *, lower(trim(raw_text, ' ')) AS text,
           array_to_string(regexp_extract_all(raw_text, '[0-9.]'), '') AS digits,
           [if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+) *'), trim(field), NULL)
            FOR field IN string_split(raw_text, ':')] AS fields
    FROM texts
), ruled AS (
    SELECT *, CASE
        WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN contains(text, 'min') AND coalesce(digits, '') = '' THEN 'no_digits'
        WHEN contains(text, 'min') AND regexp_full_match(digits, '\d+\.?\d*|\.\d+') THEN 'minutes'
        WHEN len(fields) IN (2, 3) AND list_count(fields) = len(fields) THEN 'clock'
        WHEN regexp_full_match(text, '\d+\.?\d*|\.\d+') THEN 'number'
        ELSE 'fallback' END AS rule,
        try_cast(fields AS DECIMAL(24, 6)[]) AS clock
    FROM cleaned
), valued AS (
    SELECT *, CASE
        WHEN rule IN ('blank', 'fallback') THEN 0
        WHEN rule IN ('minutes', 'number') THEN round(try_cast(digits AS DECIMAL(38, 20)), 2)
        WHEN rule = 'clock' THEN round(
            trunc((coalesce(clock[-3], 0) * 3600 + clock[-2] * 60 + clock[-1]) * 1000)::BIGINT
            // 60 * 0.001, 2)
        END AS minutes
    FROM ruled
)
SELECT raw_text, if(abs(minutes) < 100000000 OR rule = 'no_digits', rule, 'overflow') AS outcome,
       if(abs(minutes) < 100000000, minutes, NULL)::DECIMAL(10, 2) AS duration_minutes, row_count
FROM valued
