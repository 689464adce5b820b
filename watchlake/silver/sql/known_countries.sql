-- The countries that the platform knows, with ISO code and region.
SELECT * FROM (VALUES
    ('Costa Rica', 'CR', 'Central America'),
    ('México', 'MX', 'North America'),
    ('España', 'ES', 'Europe'),
    ('Argentina', 'AR', 'South America'),
    ('Colombia', 'CO', 'South America'),
    ('Chile', 'CL', 'South America'),
    ('Perú', 'PE', 'South America'),
    ('Ecuador', 'EC', 'South America')
) AS countries(country_name, iso_code, region)
