-- Full names held by more than one actor.
SELECT first_name, last_name, count(*) AS actors, CAST(min(actor_id) AS BIGINT) AS min_actor_id
FROM actor GROUP BY first_name, last_name HAVING count(*) >= 2
