-- Bookings the enrichment's inner joins drop, and why.
WITH f AS (
  SELECT b.*,
         NOT EXISTS (SELECT 1 FROM client c WHERE c.client_id = b.client_id) AS no_client,
         NOT EXISTS (SELECT 1 FROM hotel h WHERE h.hotel_id = b.hotel_id) AS no_hotel
  FROM booking b)
SELECT client_id, booking_date, room_type, hotel_id, booking_cost, currency,
       CASE WHEN no_client AND no_hotel THEN 'both' WHEN no_client THEN 'client' ELSE 'hotel' END AS reason
FROM f WHERE no_client OR no_hotel
