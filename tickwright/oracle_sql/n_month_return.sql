WITH
-- @bars
, anchor AS (
    SELECT CAST((SELECT max(run_date) FROM quote_docs) + to_months(-1) AS DATE) AS s,
           (SELECT max(date) FROM adjusted) AS end_date
), base_day AS (
    SELECT CAST(CASE isodow(s) WHEN 6 THEN s + 2 WHEN 7 THEN s + 1 ELSE s END AS DATE) AS base_date,
           end_date FROM anchor
)
SELECT e.symbol,
       round((e.split_close_price - b.split_close_price) / nullif(b.split_close_price, 0) * 100 * 100) / 100 AS pct_change
FROM base_day d
JOIN adjusted b ON b.date = d.base_date
JOIN adjusted e ON e.symbol = b.symbol AND e.date = d.end_date
