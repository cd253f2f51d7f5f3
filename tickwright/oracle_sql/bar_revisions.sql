WITH
-- @bars
SELECT symbol, date, count(DISTINCT close) AS distinct_closes, min(close) AS min_close,
       max(close) AS max_close, count(DISTINCT payload_id) AS docs
FROM xbars WHERE date IS NOT NULL AND close IS NOT NULL
GROUP BY symbol, date HAVING count(DISTINCT close) >= 2
