WITH
-- @bars
SELECT payload_id, symbol, last_refreshed, bar_count, reason IS NULL AS accepted
FROM verdicts
