-- Fixpoint of repeated first-difference upserts, with the passes each row needed.
SELECT CAST(COALESCE(s.payment_id, t.payment_id) AS BIGINT) AS payment_id,
       CASE WHEN s.payment_id IS NOT NULL THEN s.customer_id ELSE t.customer_id END AS customer_id, CASE WHEN s.payment_id IS NOT NULL THEN s.staff_id ELSE t.staff_id END AS staff_id, CASE WHEN s.payment_id IS NOT NULL THEN s.rental_id ELSE t.rental_id END AS rental_id, CASE WHEN s.payment_id IS NOT NULL THEN s.amount ELSE t.amount END AS amount, CASE WHEN s.payment_id IS NOT NULL THEN s.payment_date ELSE t.payment_date END AS payment_date,
       CAST(CASE WHEN s.payment_id IS NOT NULL AND t.payment_id IS NOT NULL THEN CAST((t.customer_id IS DISTINCT FROM s.customer_id) AS INTEGER) + CAST((t.staff_id IS DISTINCT FROM s.staff_id) AS INTEGER) + CAST((t.rental_id IS DISTINCT FROM s.rental_id) AS INTEGER) + CAST((t.amount IS DISTINCT FROM s.amount) AS INTEGER) + CAST((t.payment_date IS DISTINCT FROM s.payment_date) AS INTEGER)
                 WHEN s.payment_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS passes
FROM payment_tmp s FULL OUTER JOIN payment_stage t ON s.payment_id = t.payment_id
