WITH
-- @bars
SELECT run_date, count(*) AS rows_written FROM xbars GROUP BY run_date
