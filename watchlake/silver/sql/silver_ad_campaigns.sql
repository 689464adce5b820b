SELECT DISTINCT advertiser, 'Campaña ' || advertiser AS campaign_name,
       DATE '2024-01-01' AS start_date, DATE '2024-12-31' AS end_date,
       50000.00::DECIMAL(14, 2) AS budget_amount
FROM ad_metadata_fields
WHERE advertiser IS NOT NULL
