SELECT raw_catalog_id AS content_key, content_id AS source_content_id, trim(titulo, ' ') AS title,
       lower(trim(tipo, ' ')) AS content_type, try_cast(anio AS INT) AS release_year,
       duration_minutes, trim(descripcion, ' ') AS description
FROM raw_catalog_data
ANTI JOIN quarantine_bad_rows ON table_name = 'raw_catalog_data' AND raw_row_id = raw_catalog_id
JOIN parse_durations ON raw_text IS NOT DISTINCT FROM duracion
WHERE content_id IS NOT NULL
