-- The number of running sessions can peak only at midnight or as one starts.
WITH runs AS (
    SELECT start_ts, end_ts FROM silver_sessions WHERE end_ts > start_ts
), moments AS (
    SELECT start_ts AS moment FROM runs UNION SELECT date_trunc('day', start_ts) FROM runs
), levels AS (
    SELECT moment, count(start_ts) AS running, count(*) FILTER (start_ts = moment) AS starting
    FROM moments LEFT JOIN runs ON start_ts <= moment AND moment < end_ts
    GROUP BY moment
)
SELECT moment::DATE AS metric_date, sum(starting)::BIGINT AS sessions_started,
       first(running - starting ORDER BY moment) AS carried_over, max(running) AS peak_sessions,
       first(moment ORDER BY running DESC, moment) AS peak_ts
FROM levels
GROUP BY ALL
