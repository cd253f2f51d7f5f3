WITH
-- @bars
, anchor AS (
    SELECT (SELECT max(run_date) FROM quote_docs) AS as_of,
           (SELECT max(date) FROM adjusted) AS end_date
), horizons AS (
    SELECT m AS months, CAST(as_of + to_months(m) AS DATE) AS s, end_date
    FROM anchor, (VALUES (-1), (-3), (-6), (-12)) v(m)
), bases AS (
    SELECT months, end_date,
           CAST(CASE isodow(s) WHEN 6 THEN s + 2 WHEN 7 THEN s + 1 ELSE s END AS DATE) AS base_date
    FROM horizons
)
SELECT CAST(h.months AS INTEGER) AS months, h.base_date, h.end_date,
       (SELECT count(DISTINCT symbol) FROM adjusted WHERE date = h.base_date) AS on_base,
       (SELECT count(DISTINCT symbol) FROM adjusted WHERE date = h.end_date) AS on_end,
       (SELECT count(DISTINCT b.symbol) FROM adjusted b JOIN adjusted e
            ON e.symbol = b.symbol AND e.date = h.end_date WHERE b.date = h.base_date) AS on_both
FROM bases h
