-- The batch table after mirroring the March month, every column updated.
SELECT * FROM payment WHERE payment_date BETWEEN TIMESTAMP '2007-03-01 00:00:00' AND TIMESTAMP '2007-04-01 00:00:00'
