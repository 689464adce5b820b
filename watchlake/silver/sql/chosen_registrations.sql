-- The first sound registration of each email.
SELECT min(raw_id) AS raw_id
FROM user_registrations
ANTI JOIN quarantine_bad_rows ON table_name = 'user_registrations' AND raw_row_id = raw_id
WHERE user_id IS NOT NULL
GROUP BY lower(trim(email, ' '))
