WITH
-- @bars
SELECT c.symbol, c.split_date, c.split_ratio,
       (SELECT p.close FROM fact p WHERE p.symbol = c.symbol AND p.date < c.split_date
        ORDER BY p.date DESC LIMIT 1) AS prev_close,
       d.close AS split_day_close,
       (SELECT p.close FROM fact p WHERE p.symbol = c.symbol AND p.date < c.split_date
        ORDER BY p.date DESC LIMIT 1) / nullif(d.close, 0) AS implied_ratio
FROM combined c JOIN fact d ON d.symbol = c.symbol AND d.date = c.split_date
WHERE EXISTS (SELECT 1 FROM fact p WHERE p.symbol = c.symbol AND p.date < c.split_date)
