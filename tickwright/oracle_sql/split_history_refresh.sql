WITH
-- @bars
SELECT * FROM clean_splits
