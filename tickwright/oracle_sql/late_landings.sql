SELECT DISTINCT payload_id, upper(trim(requested_symbol)) AS symbol, run_date,
       fetched_at, CAST(CAST(timezone('UTC', fetched_at) AS DATE) - run_date AS INTEGER) AS days_late
FROM quote_docs
WHERE CAST(timezone('UTC', fetched_at) AS DATE) > run_date
