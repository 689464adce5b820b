-- The users after two loads, with the load that added each. Their assigned ids are open.
SELECT lower(trim(r.email, ' ')) AS email, raw_id AS user_key, user_id AS source_user_id,
       trim(nombre, ' ') AS full_name,
       if(fecha_ingesta < TIMESTAMPTZ '2024-09-01 00:00:00Z', 1, 2) AS load_run
FROM user_registrations r
ANTI JOIN quarantine_bad_rows ON table_name = 'user_registrations' AND raw_row_id = raw_id
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(r.email, ' ')) ORDER BY load_run, raw_id) = 1
