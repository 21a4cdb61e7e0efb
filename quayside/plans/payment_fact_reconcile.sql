-- Keys per month and status between the source and the fact table.
SELECT strftime(CASE WHEN s.payment_id IS NOT NULL THEN s.payment_date ELSE t.payment_date END, '%Y-%m') AS month,
       CASE WHEN t.payment_id IS NULL THEN 'missing' WHEN s.payment_id IS NULL THEN 'orphan'
            WHEN ((t.customer_id IS DISTINCT FROM s.customer_id) OR (t.staff_id IS DISTINCT FROM s.staff_id) OR (t.rental_id IS DISTINCT FROM s.rental_id) OR (t.amount IS DISTINCT FROM s.amount) OR (t.payment_date IS DISTINCT FROM s.payment_date)) THEN 'stale' ELSE 'same' END AS status,
       count(*) AS rows
FROM payment s FULL OUTER JOIN payment_stage t ON s.payment_id = t.payment_id
GROUP BY ALL
