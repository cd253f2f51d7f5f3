WITH
-- @bars
SELECT symbol, split_date, split_ratio FROM combined
