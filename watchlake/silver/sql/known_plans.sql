-- The plans on sale, with their monthly price.
SELECT plan_name, price::DECIMAL(10, 2) AS plan_price
FROM (VALUES ('Premium', 14.99), ('Con Publicidad', 4.99), ('Gratis', 0.00))
    AS plans(plan_name, price)
