WITH
-- @bars
SELECT * FROM intervals
