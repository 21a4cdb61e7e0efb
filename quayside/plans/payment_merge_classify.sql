-- Mirror outcome of each key between the March month and the batch table.
WITH w AS (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00')
SELECT CAST(COALESCE(s.payment_id, t.payment_id) AS BIGINT) AS payment_id,
       CASE WHEN t.payment_id IS NULL THEN 'insert'
            WHEN s.payment_id IS NULL THEN 'delete'
            WHEN ((t.customer_id IS DISTINCT FROM s.customer_id) OR (t.staff_id IS DISTINCT FROM s.staff_id) OR (t.rental_id IS DISTINCT FROM s.rental_id) OR (t.amount IS DISTINCT FROM s.amount) OR (t.payment_date IS DISTINCT FROM s.payment_date)) THEN 'update' ELSE 'unchanged' END AS outcome,
       CASE WHEN s.payment_id IS NOT NULL AND t.payment_id IS NOT NULL THEN CASE WHEN (t.customer_id IS DISTINCT FROM s.customer_id) THEN 'customer_id' WHEN (t.staff_id IS DISTINCT FROM s.staff_id) THEN 'staff_id' WHEN (t.rental_id IS DISTINCT FROM s.rental_id) THEN 'rental_id' WHEN (t.amount IS DISTINCT FROM s.amount) THEN 'amount' WHEN (t.payment_date IS DISTINCT FROM s.payment_date) THEN 'payment_date' END END AS first_changed,
       CASE WHEN s.payment_id IS NOT NULL AND t.payment_id IS NOT NULL THEN CAST((t.customer_id IS DISTINCT FROM s.customer_id) AS INTEGER) + CAST((t.staff_id IS DISTINCT FROM s.staff_id) AS INTEGER) + CAST((t.rental_id IS DISTINCT FROM s.rental_id) AS INTEGER) + CAST((t.amount IS DISTINCT FROM s.amount) AS INTEGER) + CAST((t.payment_date IS DISTINCT FROM s.payment_date) AS INTEGER) ELSE 0 END AS changed_columns
FROM w s FULL OUTER JOIN payment_tmp t ON s.payment_id = t.payment_id
