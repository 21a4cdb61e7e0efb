-- The stage dimension after a refresh from landing.
SELECT CAST(actor_id AS INTEGER) AS actor_id, first_name, last_name, last_update FROM actor
