-- The batch table after mirroring the March month by the first-difference rule.
WITH w AS (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00')
SELECT CAST(s.payment_id AS INTEGER) AS payment_id,
       CASE WHEN t.payment_id IS NULL THEN s.customer_id WHEN TRUE AND (t.customer_id IS DISTINCT FROM s.customer_id) THEN s.customer_id ELSE t.customer_id END AS customer_id,
       CASE WHEN t.payment_id IS NULL THEN s.staff_id WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND (t.staff_id IS DISTINCT FROM s.staff_id) THEN s.staff_id ELSE t.staff_id END AS staff_id,
       CASE WHEN t.payment_id IS NULL THEN s.rental_id WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND NOT (t.staff_id IS DISTINCT FROM s.staff_id) AND (t.rental_id IS DISTINCT FROM s.rental_id) THEN s.rental_id ELSE t.rental_id END AS rental_id,
       CASE WHEN t.payment_id IS NULL THEN s.amount WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND NOT (t.staff_id IS DISTINCT FROM s.staff_id) AND NOT (t.rental_id IS DISTINCT FROM s.rental_id) AND (t.amount IS DISTINCT FROM s.amount) THEN s.amount ELSE t.amount END AS amount,
       CASE WHEN t.payment_id IS NULL THEN s.payment_date WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND NOT (t.staff_id IS DISTINCT FROM s.staff_id) AND NOT (t.rental_id IS DISTINCT FROM s.rental_id) AND NOT (t.amount IS DISTINCT FROM s.amount) AND (t.payment_date IS DISTINCT FROM s.payment_date) THEN s.payment_date ELSE t.payment_date END AS payment_date
FROM w s LEFT JOIN payment_tmp t ON s.payment_id = t.payment_id
