-- The March landing month and the batch table lined up by payment id.
WITH w AS (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00')
SELECT CAST(COALESCE(s.payment_id, t.payment_id) AS BIGINT) AS payment_id,
       s.payment_id IS NOT NULL AS in_source, t.payment_id IS NOT NULL AS in_target,
       s.customer_id AS s_customer_id, s.staff_id AS s_staff_id, s.rental_id AS s_rental_id, s.amount AS s_amount, s.payment_date AS s_payment_date,
       t.customer_id AS t_customer_id, t.staff_id AS t_staff_id, t.rental_id AS t_rental_id, t.amount AS t_amount, t.payment_date AS t_payment_date
FROM w s FULL OUTER JOIN payment_tmp t ON s.payment_id = t.payment_id
