WITH
-- @bars
SELECT symbol, min(date) AS first_date, count(*) AS bars FROM fact GROUP BY symbol
