-- The stage dimension after the end-to-end dimension job.
SELECT CAST(actor_id AS INTEGER) AS actor_id, first_name, last_name, last_update FROM actor
