-- Client ids on more than one client row.
SELECT c.client_id, c.rows, d.distinct_rows
FROM (SELECT client_id, count(*) AS rows FROM client GROUP BY client_id HAVING count(*) >= 2) c
JOIN (SELECT client_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM client) GROUP BY client_id) d
  USING (client_id)
