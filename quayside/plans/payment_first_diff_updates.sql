-- Changed fact rows after one first-difference update from the batch table.
SELECT CAST(t.payment_id AS BIGINT) AS payment_id,
       CASE WHEN TRUE AND (t.customer_id IS DISTINCT FROM s.customer_id) THEN s.customer_id ELSE t.customer_id END AS customer_id,
       CASE WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND (t.staff_id IS DISTINCT FROM s.staff_id) THEN s.staff_id ELSE t.staff_id END AS staff_id,
       CASE WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND NOT (t.staff_id IS DISTINCT FROM s.staff_id) AND (t.rental_id IS DISTINCT FROM s.rental_id) THEN s.rental_id ELSE t.rental_id END AS rental_id,
       CASE WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND NOT (t.staff_id IS DISTINCT FROM s.staff_id) AND NOT (t.rental_id IS DISTINCT FROM s.rental_id) AND (t.amount IS DISTINCT FROM s.amount) THEN s.amount ELSE t.amount END AS amount,
       CASE WHEN NOT (t.customer_id IS DISTINCT FROM s.customer_id) AND NOT (t.staff_id IS DISTINCT FROM s.staff_id) AND NOT (t.rental_id IS DISTINCT FROM s.rental_id) AND NOT (t.amount IS DISTINCT FROM s.amount) AND (t.payment_date IS DISTINCT FROM s.payment_date) THEN s.payment_date ELSE t.payment_date END AS payment_date,
       CASE WHEN (t.customer_id IS DISTINCT FROM s.customer_id) THEN 'customer_id' WHEN (t.staff_id IS DISTINCT FROM s.staff_id) THEN 'staff_id' WHEN (t.rental_id IS DISTINCT FROM s.rental_id) THEN 'rental_id' WHEN (t.amount IS DISTINCT FROM s.amount) THEN 'amount' WHEN (t.payment_date IS DISTINCT FROM s.payment_date) THEN 'payment_date' END AS updated_column
FROM payment_tmp s JOIN payment_stage t ON s.payment_id = t.payment_id
WHERE ((t.customer_id IS DISTINCT FROM s.customer_id) OR (t.staff_id IS DISTINCT FROM s.staff_id) OR (t.rental_id IS DISTINCT FROM s.rental_id) OR (t.amount IS DISTINCT FROM s.amount) OR (t.payment_date IS DISTINCT FROM s.payment_date))
