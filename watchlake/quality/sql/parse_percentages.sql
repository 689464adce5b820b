WITH texts AS (
    SELECT tiempo_visto_pct AS raw_text, trim(replace(tiempo_visto_pct, '%', ''), ' ') AS text,
           count(*) AS row_count
    FROM raw_streaming_logs
    GROUP BY ALL
), ruled AS (
    SELECT *, try_cast(text AS DECIMAL(34, 20)) AS number, CASE
        WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'fallback'
        WHEN number > 0 AND number <= 1 THEN 'fraction'
        ELSE 'percent' END AS rule,
        round(CASE rule WHEN 'fraction' THEN number * 100 WHEN 'percent' THEN number ELSE 0 END, 2)
            AS share
    FROM texts
)
SELECT raw_text, if(abs(share) < 1000, rule, 'overflow') AS outcome,
       if(abs(share) < 1000, share, NULL)::DECIMAL(5, 2) AS watched_pct, row_count
FROM ruled
