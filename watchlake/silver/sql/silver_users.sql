SELECT raw_id AS user_key, user_id AS source_user_id, trim(nombre, ' ') AS full_name,
       lower(trim(r.email, ' ')) AS email, nullif(trim(pais, ' '), '') AS country_name,
       plan_name, plan_price, instant AS registration_ts, true AS active
FROM user_registrations r
JOIN chosen_registrations USING (raw_id)
LEFT JOIN known_plans ON plan_name = trim(tipo_suscripcion, ' ')
LEFT JOIN readable_times ON raw_text = fecha_registro
