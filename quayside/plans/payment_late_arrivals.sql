-- Source payments missing from the fact table yet dated within the range it covers.
SELECT * FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM payment_stage t WHERE t.payment_id = p.payment_id)
  AND p.payment_date <= (SELECT max(payment_date) FROM payment_stage)
