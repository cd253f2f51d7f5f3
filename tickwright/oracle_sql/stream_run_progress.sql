WITH
-- @bars
SELECT run_date, count(*) AS docs, count(*) FILTER (WHERE reason IS NULL) AS accepted
FROM verdicts GROUP BY run_date
