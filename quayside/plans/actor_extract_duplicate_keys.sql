-- Keys repeated within a batch of the actor extract.
WITH r AS (
  SELECT *,
         CASE WHEN actor_id IS NULL THEN NULL WHEN NOT regexp_full_match(actor_id, '\s*[+-]?[0-9]+\s*') THEN 'syntax' WHEN try_cast(regexp_extract(actor_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN NULL ELSE 'range' END AS r_actor_id,
         CASE WHEN first_name IS NOT NULL AND length(rtrim(first_name)) > 45 THEN 'length' END AS r_first_name,
         CASE WHEN last_name IS NOT NULL AND length(rtrim(last_name)) > 45 THEN 'length' END AS r_last_name,
         CASE WHEN last_update IS NULL THEN NULL WHEN NOT regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'syntax' WHEN try_cast(last_update AS TIMESTAMP) IS NOT NULL AND CAST(substr(last_update, 12, 2) AS INTEGER) < 24 THEN NULL ELSE 'range' END AS r_last_update
  FROM actor_extract),
v AS (
  SELECT *,
         CASE WHEN r_actor_id IS NULL THEN CAST(try_cast(regexp_extract(actor_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) AS INTEGER) END AS v_actor_id,
         CASE WHEN r_first_name IS NULL THEN CASE WHEN length(first_name) > 45 THEN substr(first_name, 1, 45) ELSE first_name END END AS v_first_name,
         CASE WHEN r_last_name IS NULL THEN CASE WHEN length(last_name) > 45 THEN substr(last_name, 1, 45) ELSE last_name END END AS v_last_name,
         CASE WHEN r_last_update IS NULL THEN try_cast(last_update AS TIMESTAMP) END AS v_last_update,
         (actor_id IS NULL OR first_name IS NULL OR last_name IS NULL OR r_actor_id IS NOT NULL OR r_first_name IS NOT NULL OR r_last_name IS NOT NULL OR r_last_update IS NOT NULL) AS other_bad
  FROM r),
dups AS (
  SELECT batch_id, v_actor_id AS dup_key, count(*) AS n
  FROM v WHERE v_actor_id IS NOT NULL GROUP BY batch_id, v_actor_id HAVING count(*) >= 2),
lines AS (
  SELECT v.*, d.n IS NOT NULL AS dup, (v.other_bad OR d.n IS NOT NULL) AS bad
  FROM v LEFT JOIN dups d ON v.batch_id = d.batch_id AND v.v_actor_id = d.dup_key),
audit AS (
  SELECT batch_id, count(*) AS lines, CAST(count_if(bad) AS BIGINT) AS bad_lines, count_if(bad) = 0 AS accepted,
         CASE WHEN count_if(bad) = 0 THEN count(*) ELSE 0 END AS rows_loaded
  FROM lines GROUP BY batch_id),
batch_order AS (
  SELECT batch_id, min(extracted_at) AS first_at FROM actor_extract GROUP BY batch_id)
SELECT batch_id, dup_key AS actor_id, n AS lines FROM dups
