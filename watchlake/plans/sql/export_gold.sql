SELECT 'bi' AS audience, * EXCLUDE (layer)
FROM control_totals WHERE layer IN ('gold', 'view', 'aggregate')
UNION ALL
SELECT 'api', * EXCLUDE (layer) FROM control_totals WHERE layer = 'view'
