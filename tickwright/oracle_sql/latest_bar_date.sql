WITH
-- @bars
SELECT max_date AS latest_date,
       (SELECT count(DISTINCT symbol) FROM fact WHERE date = max_date) AS symbols
FROM (SELECT max(date) AS max_date FROM fact)
