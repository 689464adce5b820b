WITH texts AS (
    SELECT payment_amount AS raw_text, count(*) AS row_count FROM raw_subscription_data GROUP BY ALL
), ruled AS (
    SELECT *, array_to_string(regexp_extract_all(raw_text, '[0-9.]'), '') AS digits, CASE
        WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'blank'
        WHEN regexp_full_match(digits, '\d+\.?\d*|\.\d+') THEN 'number'
        ELSE 'fallback' END AS rule,
        if(rule = 'number', round(try_cast(digits AS DECIMAL(38, 20)), 2), 0) AS number
    FROM texts
)
SELECT raw_text, if(number < 100000000, rule, 'overflow') AS outcome,
       if(number < 100000000, number, NULL)::DECIMAL(10, 2) AS amount, row_count
FROM ruled
