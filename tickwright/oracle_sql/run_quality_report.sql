WITH
-- @bars
SELECT run_date, count(*) AS docs,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       coalesce(sum(bar_count) FILTER (WHERE reason IS NULL), 0) AS bars,
       count(DISTINCT symbol) FILTER (WHERE reason IS NULL) AS symbols
FROM verdicts GROUP BY run_date
