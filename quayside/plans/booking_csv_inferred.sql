-- The booking feed as re-read from CSV with inferred types.
SELECT client_id, booking_date, room_type, hotel_id, booking_cost, currency FROM booking
