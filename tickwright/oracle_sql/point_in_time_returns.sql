WITH pit AS (SELECT max(run_date) AS d FROM quote_docs),
known_docs AS (
    SELECT q.* FROM quote_docs q, pit
    WHERE q.run_date <= pit.d AND q.fetched_at < timezone('UTC', CAST(pit.d + 1 AS TIMESTAMP))
),
known_events AS (
    SELECT e.* FROM split_events e, pit
    WHERE e.recorded_at < timezone('UTC', CAST(pit.d + 1 AS TIMESTAMP))
),
-- @bars known_docs known_events
, horizons AS (
    SELECT m AS months, CAST(d + to_months(m) AS DATE) AS s FROM pit, (VALUES (-1), (-3), (-6), (-12)) v(m)
), bases AS (
    SELECT months, CAST(CASE isodow(s) WHEN 6 THEN s + 2 WHEN 7 THEN s + 1 ELSE s END AS DATE) AS base_date
    FROM horizons
)
SELECT e.symbol, CAST(h.months AS INTEGER) AS months,
       round((e.split_close_price - b.split_close_price) / nullif(b.split_close_price, 0) * 100 * 100) / 100 AS pct_change
FROM bases h JOIN adjusted b ON b.date = h.base_date
JOIN adjusted e ON e.symbol = b.symbol AND e.date = (SELECT max(date) FROM adjusted)
