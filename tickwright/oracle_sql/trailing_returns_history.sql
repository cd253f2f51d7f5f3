WITH
-- @bars
, months AS (
    SELECT CAST(last_day(m) AS DATE) AS as_of
    FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                        INTERVAL 1 MONTH)) AS m FROM adjusted)
), ends AS (
    SELECT as_of, (SELECT max(date) FROM adjusted WHERE date <= as_of) AS end_date FROM months
), anchors AS (
    SELECT as_of, end_date, v.m AS months, CAST(as_of + to_months(v.m) AS DATE) AS s
    FROM ends, (VALUES (-1), (-3), (-6), (-12)) v(m)
), dated AS (
    SELECT as_of, end_date, months,
           CAST(CASE isodow(s) WHEN 6 THEN s + 2 WHEN 7 THEN s + 1 ELSE s END AS DATE) AS base_date
    FROM anchors
)
SELECT a.as_of, e.symbol, CAST(a.months AS INTEGER) AS months,
       round((e.split_close_price - b.split_close_price) / nullif(b.split_close_price, 0) * 100 * 100) / 100 AS pct_change
FROM dated a
JOIN adjusted b ON b.date = a.base_date
JOIN adjusted e ON e.symbol = b.symbol AND e.date = a.end_date
