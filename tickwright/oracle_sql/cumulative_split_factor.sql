WITH
-- @bars
SELECT s.symbol, s.split_date,
       (SELECT product(l.split_ratio) FROM combined l
        WHERE l.symbol = s.symbol AND l.split_date >= s.split_date) AS factor
FROM combined s
