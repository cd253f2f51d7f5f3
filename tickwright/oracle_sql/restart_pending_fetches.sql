WITH
-- @bars
, d AS (SELECT max(run_date) AS day FROM fetch_log),
due AS (
    SELECT upper(trim(symbol)) AS symbol FROM listings, d
    WHERE listed_on <= d.day AND (delisted_on IS NULL OR delisted_on > d.day)
),
landed AS (
    SELECT DISTINCT upper(trim(requested_symbol)) AS symbol FROM verdicts, d
    WHERE reason IS NULL AND run_date = d.day
),
tries AS (
    SELECT upper(trim(symbol)) AS symbol, count(*) AS attempts,
           arg_max(error, (attempted_at, attempt_id)) AS last_error
    FROM fetch_log, d WHERE run_date = d.day GROUP BY 1
)
SELECT u.symbol, coalesce(t.attempts, 0) AS attempts, t.last_error
FROM due u LEFT JOIN tries t USING (symbol)
WHERE u.symbol NOT IN (SELECT symbol FROM landed)
