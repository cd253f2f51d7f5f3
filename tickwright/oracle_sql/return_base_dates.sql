WITH shifted AS (
    SELECT DISTINCT run_date AS as_of, m AS months,
           CAST(run_date + to_months(m) AS DATE) AS s
    FROM quote_docs, (VALUES (-1), (-3), (-6), (-12)) v(m)
)
SELECT as_of, CAST(months AS INTEGER) AS months,
       CAST(CASE isodow(s) WHEN 6 THEN s + 2 WHEN 7 THEN s + 1 ELSE s END AS DATE) AS base_date
FROM shifted
