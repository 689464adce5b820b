SELECT country_name, iso_code, region
FROM (SELECT DISTINCT trim(pais, ' ') AS country_name FROM user_registrations)
LEFT JOIN known_countries USING (country_name)
WHERE country_name <> ''
