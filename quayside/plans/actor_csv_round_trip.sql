-- The actor table as read back from its CSV export.
SELECT CAST(actor_id AS INTEGER) AS actor_id, first_name, last_name, last_update FROM actor
