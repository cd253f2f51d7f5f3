WITH
-- @bars
SELECT symbol, max(date) AS last_date,
       CAST((SELECT max(date) FROM fact) - max(date) AS INTEGER) AS days_behind
FROM fact GROUP BY symbol HAVING max(date) < (SELECT max(date) FROM fact)
