WITH
-- @bars
SELECT payload_id, upper(trim(requested_symbol)) AS symbol, run_date, reason
FROM verdicts WHERE reason IS NOT NULL
