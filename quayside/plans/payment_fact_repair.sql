-- Source payments that the fact table lacks or holds with other values.
SELECT s.payment_id, CASE WHEN t.payment_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN t.payment_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
         CASE WHEN t.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
         CASE WHEN t.staff_id IS DISTINCT FROM s.staff_id THEN 'staff_id' END,
         CASE WHEN t.rental_id IS DISTINCT FROM s.rental_id THEN 'rental_id' END,
         CASE WHEN t.amount IS DISTINCT FROM s.amount THEN 'amount' END,
         CASE WHEN t.payment_date IS DISTINCT FROM s.payment_date THEN 'payment_date' END], lambda x: x IS NOT NULL) END AS changed_columns,
       CAST(s.amount - coalesce(t.amount, 0) AS DECIMAL(6,2)) AS amount_change
FROM (SELECT CAST(payment_id AS INTEGER) AS payment_id, * EXCLUDE (payment_id) FROM payment) s
LEFT JOIN payment_stage t ON s.payment_id = t.payment_id
WHERE t.payment_id IS NULL OR len(changed_columns) > 0
