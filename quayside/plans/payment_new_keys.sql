-- Batch-table rows whose key the fact table lacks.
SELECT * FROM payment_tmp s WHERE NOT EXISTS (SELECT 1 FROM payment_stage t WHERE t.payment_id = s.payment_id)
