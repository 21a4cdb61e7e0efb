-- May 2007 payments as re-read with inferred types.
SELECT CAST(payment_id AS BIGINT) AS payment_id, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(staff_id AS BIGINT) AS staff_id, CAST(rental_id AS BIGINT) AS rental_id,
       CAST(amount AS DOUBLE) AS amount, payment_date
FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-05-01 00:00:00' AND TIMESTAMP '2007-06-01 00:00:00'
