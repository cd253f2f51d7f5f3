WITH
-- @bars
SELECT symbol, split_date, split_ratio,
       lag(split_date) OVER (PARTITION BY symbol ORDER BY split_date) AS prev_split_date
FROM combined
