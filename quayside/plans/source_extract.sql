-- Rows in each nightly extract file.
SELECT 'actor' AS table_name, count(*) AS rows FROM actor
UNION ALL
SELECT 'payment', count(*) FROM (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00') w
