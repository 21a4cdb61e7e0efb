-- Keys repeated within a batch of the payment extract.
WITH r AS (
  SELECT *,
         CASE WHEN payment_id IS NULL THEN NULL WHEN NOT regexp_full_match(payment_id, '\s*[+-]?[0-9]+\s*') THEN 'syntax' WHEN try_cast(regexp_extract(payment_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN NULL ELSE 'range' END AS r_payment_id,
         CASE WHEN customer_id IS NULL THEN NULL WHEN NOT regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') THEN 'syntax' WHEN try_cast(regexp_extract(customer_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) BETWEEN -32768 AND 32767 THEN NULL ELSE 'range' END AS r_customer_id,
         CASE WHEN staff_id IS NULL THEN NULL WHEN NOT regexp_full_match(staff_id, '\s*[+-]?[0-9]+\s*') THEN 'syntax' WHEN try_cast(regexp_extract(staff_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) BETWEEN -32768 AND 32767 THEN NULL ELSE 'range' END AS r_staff_id,
         CASE WHEN rental_id IS NULL THEN NULL WHEN NOT regexp_full_match(rental_id, '\s*[+-]?[0-9]+\s*') THEN 'syntax' WHEN try_cast(regexp_extract(rental_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN NULL ELSE 'range' END AS r_rental_id,
         CASE WHEN amount IS NULL THEN NULL WHEN NOT regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'syntax' WHEN abs(round(try_cast(regexp_extract(amount, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(38,6)), 2)) <= 999.99 THEN NULL ELSE 'range' END AS r_amount,
         CASE WHEN payment_date IS NULL THEN NULL WHEN NOT regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'syntax' WHEN try_cast(payment_date AS TIMESTAMP) IS NOT NULL AND CAST(substr(payment_date, 12, 2) AS INTEGER) < 24 THEN NULL ELSE 'range' END AS r_payment_date
  FROM payment_extract),
v AS (
  SELECT *,
         CASE WHEN r_payment_id IS NULL THEN CAST(try_cast(regexp_extract(payment_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) AS INTEGER) END AS v_payment_id,
         CASE WHEN r_customer_id IS NULL THEN CAST(try_cast(regexp_extract(customer_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) AS SMALLINT) END AS v_customer_id,
         CASE WHEN r_staff_id IS NULL THEN CAST(try_cast(regexp_extract(staff_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) AS SMALLINT) END AS v_staff_id,
         CASE WHEN r_rental_id IS NULL THEN CAST(try_cast(regexp_extract(rental_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) AS INTEGER) END AS v_rental_id,
         CASE WHEN r_amount IS NULL THEN CAST(round(try_cast(regexp_extract(amount, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(38,6)), 2) AS DECIMAL(5,2)) END AS v_amount,
         CASE WHEN r_payment_date IS NULL THEN try_cast(payment_date AS TIMESTAMP) END AS v_payment_date,
         (payment_id IS NULL OR customer_id IS NULL OR staff_id IS NULL OR rental_id IS NULL OR amount IS NULL OR payment_date IS NULL OR r_payment_id IS NOT NULL OR r_customer_id IS NOT NULL OR r_staff_id IS NOT NULL OR r_rental_id IS NOT NULL OR r_amount IS NOT NULL OR r_payment_date IS NOT NULL) AS other_bad
  FROM r),
dups AS (
  SELECT batch_id, v_payment_id AS dup_key, count(*) AS n
  FROM v WHERE v_payment_id IS NOT NULL GROUP BY batch_id, v_payment_id HAVING count(*) >= 2),
lines AS (
  SELECT v.*, d.n IS NOT NULL AS dup, (v.other_bad OR d.n IS NOT NULL) AS bad
  FROM v LEFT JOIN dups d ON v.batch_id = d.batch_id AND v.v_payment_id = d.dup_key),
audit AS (
  SELECT batch_id, count(*) AS lines, CAST(count_if(bad) AS BIGINT) AS bad_lines, count_if(bad) = 0 AS accepted,
         CASE WHEN count_if(bad) = 0 THEN count(*) ELSE 0 END AS rows_loaded
  FROM lines GROUP BY batch_id),
batch_order AS (
  SELECT batch_id, min(extracted_at) AS first_at FROM payment_extract GROUP BY batch_id)
SELECT batch_id, dup_key AS payment_id, n AS lines FROM dups
