-- Per hotel: slashed booking dates that are real dates only month first, only day first, or
-- both ways with different meaning; texts that are no date at all.
WITH d AS (
  SELECT hotel_id, booking_date,
         CASE WHEN regexp_full_match(booking_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_cast(substr(booking_date, 7, 4) || '-' || substr(booking_date, 1, 2) || '-' || substr(booking_date, 4, 2) AS DATE) END AS m,
         CASE WHEN regexp_full_match(booking_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_cast(substr(booking_date, 7, 4) || '-' || substr(booking_date, 4, 2) || '-' || substr(booking_date, 1, 2) AS DATE) END AS d,
         CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN try_cast(replace(booking_date, '/', '-') AS DATE) END AS y
  FROM booking),
n AS (
  SELECT hotel_id, count_if(m IS NOT NULL AND d IS NULL) AS month_first, count_if(d IS NOT NULL AND m IS NULL) AS day_first,
         count_if(m IS NOT NULL AND d IS NOT NULL AND m <> d) AS either_way,
         count_if(booking_date IS NOT NULL AND coalesce(m, d, y) IS NULL) AS unreadable
  FROM d GROUP BY hotel_id)
SELECT hotel_id, CAST(month_first AS BIGINT) AS month_first, CAST(day_first AS BIGINT) AS day_first, CAST(either_way AS BIGINT) AS either_way,
       CASE WHEN month_first > 0 AND day_first > 0 THEN 'mixed' WHEN month_first > 0 THEN 'month' WHEN day_first > 0 THEN 'day'
            WHEN either_way > 0 THEN 'open' END AS date_order, CAST(unreadable AS BIGINT) AS unreadable
FROM n
