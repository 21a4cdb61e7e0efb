-- Lines of the actor extract missing a required value.
SELECT batch_id, file_id, line_no, 'actor_id' AS column_name FROM actor_extract WHERE actor_id IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'first_name' AS column_name FROM actor_extract WHERE first_name IS NULL
UNION ALL
SELECT batch_id, file_id, line_no, 'last_name' AS column_name FROM actor_extract WHERE last_name IS NULL
