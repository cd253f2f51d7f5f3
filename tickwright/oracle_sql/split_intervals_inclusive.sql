WITH
-- @bars
SELECT * FROM ranges WHERE valid_from <= valid_to
