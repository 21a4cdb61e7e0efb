-- The caller's query of payment ids and customers.
SELECT payment_id, customer_id FROM payment
