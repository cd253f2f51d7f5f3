WITH
-- @bars
, anchor AS (
    SELECT (SELECT max(run_date) FROM quote_docs) AS as_of,
           (SELECT max(date) FROM adjusted) AS end_date
), horizons AS (
    SELECT m AS months, CAST(as_of + to_months(m) AS DATE) AS s FROM anchor, (VALUES (-1), (-3), (-6), (-12)) v(m)
), bases AS (
    SELECT months, CAST(CASE isodow(s) WHEN 6 THEN s + 2 WHEN 7 THEN s + 1 ELSE s END AS DATE) AS base_date
    FROM horizons
), r AS (
    SELECT e.symbol, h.months,
           round((e.split_close_price - b.split_close_price) / nullif(b.split_close_price, 0) * 100 * 100) / 100 AS pct_change
    FROM bases h JOIN adjusted b ON b.date = h.base_date
    JOIN adjusted e ON e.symbol = b.symbol AND e.date = (SELECT end_date FROM anchor)
)
SELECT l.sector, CAST(r.months AS INTEGER) AS months, count(*) AS symbols,
       count(r.pct_change) AS with_return, avg(r.pct_change) AS avg_pct,
       min(r.pct_change) AS min_pct, max(r.pct_change) AS max_pct
FROM r JOIN (SELECT upper(trim(symbol)) AS symbol, sector FROM listings) l USING (symbol)
GROUP BY l.sector, r.months
