-- Batch-table rows whose key is not in the March month.
WITH w AS (SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00')
SELECT * FROM payment_tmp t WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.payment_id = t.payment_id)
