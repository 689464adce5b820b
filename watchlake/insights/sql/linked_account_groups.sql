WITH RECURSIVE cleaned AS (
    SELECT raw_id, nullif(user_id, '') AS account, nullif(lower(trim(email, ' ')), '') AS address
    FROM user_registrations
), links AS (
    SELECT a.raw_id, b.raw_id AS other FROM cleaned a JOIN cleaned b USING (account)
    UNION SELECT a.raw_id, b.raw_id FROM cleaned a JOIN cleaned b USING (address)
), reached AS (
    SELECT raw_id, raw_id AS origin FROM cleaned
    UNION SELECT other, origin FROM reached JOIN links USING (raw_id) WHERE other > origin
), members AS (
    SELECT raw_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT raw_id, group_id, count(*) OVER same_group AS group_size,
       count(DISTINCT account) OVER same_group AS distinct_user_ids,
       count(DISTINCT address) OVER same_group AS distinct_emails
FROM members JOIN cleaned USING (raw_id)
WINDOW same_group AS (PARTITION BY group_id)
