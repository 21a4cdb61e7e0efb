-- The March month as read back from its CSV extract.
SELECT CAST(payment_id AS INTEGER) AS payment_id, customer_id, staff_id, rental_id, amount, payment_date
FROM (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00') w
