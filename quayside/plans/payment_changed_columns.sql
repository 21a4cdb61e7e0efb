-- Which non-key columns differ between the batch and fact tables, per shared key.
SELECT CAST(t.payment_id AS BIGINT) AS payment_id,
       (t.customer_id IS DISTINCT FROM s.customer_id) AS customer_id_changed, (t.staff_id IS DISTINCT FROM s.staff_id) AS staff_id_changed, (t.rental_id IS DISTINCT FROM s.rental_id) AS rental_id_changed, (t.amount IS DISTINCT FROM s.amount) AS amount_changed, (t.payment_date IS DISTINCT FROM s.payment_date) AS payment_date_changed
FROM payment_tmp s JOIN payment_stage t ON s.payment_id = t.payment_id
