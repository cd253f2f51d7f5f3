WITH
-- @bars
, firsts AS (SELECT symbol, min(split_date) AS d1, product(split_ratio) AS factor
             FROM combined GROUP BY symbol),
bar_start AS (SELECT symbol, min(date) AS first_date FROM fact GROUP BY symbol)
SELECT b.symbol, b.first_date AS valid_from, CAST(s.d1 - INTERVAL 1 DAY AS DATE) AS valid_to,
       s.factor
FROM firsts s JOIN bar_start b USING (symbol)
WHERE b.first_date < CAST(s.d1 - INTERVAL 1 DAY AS DATE)
