SELECT metric, total::TEXT AS metric_value
FROM (VALUES
    ('Total Usuarios', (SELECT count(*) FROM silver_users)),
    ('Total Contenido', (SELECT count(*) FROM silver_content)),
    ('Total Sesiones Streaming', (SELECT count(*) FROM silver_sessions)),
    ('Total Impresiones Publicidad', (SELECT count(*) FROM silver_ad_impressions)),
    ('Total Playlists', (SELECT count(*) FROM view_playlist_details))
) AS totals(metric, total)
