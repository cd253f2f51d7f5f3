WITH
-- @bars
SELECT DISTINCT date, year, week_no, month, day_no FROM xbars WHERE date IS NOT NULL
