-- Audit counts of the two landing loads.
SELECT 'landing.actor' AS table_name, CAST(0 AS BIGINT) AS rows_before, count(*) AS rows_after FROM actor
UNION ALL
SELECT 'landing.payment', 0, count(*) FROM (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00') w
