WITH
-- @bars
, cal AS (SELECT DISTINCT date FROM fact),
spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM fact GROUP BY symbol)
SELECT s.symbol, c.date
FROM spans s JOIN cal c ON c.date > s.lo AND c.date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.symbol = s.symbol AND f.date = c.date)
