-- The fact table after upserting the batch table, every column updated.
SELECT * FROM payment_tmp
UNION ALL
SELECT * FROM payment_stage t WHERE NOT EXISTS (SELECT 1 FROM payment_tmp s WHERE s.payment_id = t.payment_id)
