-- Lines of the payment extract missing a required value.
SELECT batch_id, file_id, line_no, 'payment_id' AS column_name FROM payment_extract WHERE payment_id IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'customer_id' AS column_name FROM payment_extract WHERE customer_id IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'staff_id' AS column_name FROM payment_extract WHERE staff_id IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'rental_id' AS column_name FROM payment_extract WHERE rental_id IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'amount' AS column_name FROM payment_extract WHERE amount IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'payment_date' AS column_name FROM payment_extract WHERE payment_date IS NULL
