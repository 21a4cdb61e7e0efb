-- Bookings joined to clients and hotels, dates and currency cleaned.
WITH j AS (
  SELECT b.client_id, b.booking_date, b.room_type, b.hotel_id, b.booking_cost, b.currency,
         c.age, c.name AS client_name, c.type AS client_type, h.name AS hotel_name
  FROM booking b JOIN client c ON b.client_id = c.client_id JOIN hotel h ON b.hotel_id = h.hotel_id)
SELECT client_id, CASE WHEN booking_date IS NULL THEN NULL
            WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN coalesce(try_cast(booking_date AS DATE), error('bad date'))
            WHEN regexp_full_match(booking_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN coalesce(try_cast(replace(booking_date, '/', '-') AS DATE), error('bad date'))
            WHEN regexp_full_match(booking_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN coalesce(try_cast(substr(booking_date, 7, 4) || '-' || substr(booking_date, 1, 2) || '-' || substr(booking_date, 4, 2) AS DATE), error('bad date'))
            ELSE error('bad date') END AS booking_date, room_type, hotel_id,
       CASE WHEN currency = 'EUR' THEN booking_cost * CAST(0.8 AS DOUBLE) ELSE booking_cost END AS booking_cost,
       CASE WHEN currency = 'EUR' THEN 'GBP' ELSE currency END AS currency, age, client_name, client_type, hotel_name
FROM j
