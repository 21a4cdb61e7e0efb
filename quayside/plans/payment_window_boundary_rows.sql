-- Payments dated exactly at a month start.
SELECT * FROM payment WHERE payment_date = date_trunc('month', payment_date)
