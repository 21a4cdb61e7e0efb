-- Pairs of hotels with clients in common, by the clients of the enriched bookings.
WITH guest AS (
  SELECT DISTINCT client_id, hotel_id FROM booking
  WHERE client_id IN (SELECT client_id FROM client) AND hotel_id IN (SELECT hotel_id FROM hotel)),
size AS (SELECT hotel_id, count(*) AS n FROM guest GROUP BY hotel_id),
pair AS (
  SELECT a.hotel_id AS hotel_a, b.hotel_id AS hotel_b, count(*) AS clients_both
  FROM guest a JOIN guest b ON a.client_id = b.client_id AND a.hotel_id < b.hotel_id GROUP BY ALL)
SELECT hotel_a, hotel_b, a.n AS clients_a, b.n AS clients_b, clients_both, CAST(clients_both AS DOUBLE) / (a.n + b.n - clients_both) AS similarity
FROM pair JOIN size a ON a.hotel_id = hotel_a JOIN size b ON b.hotel_id = hotel_b
