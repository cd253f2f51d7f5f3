WITH
-- @bars
, per_run AS (
    SELECT symbol, date, run_date, fetched_at, payload_id FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date, run_date
                                     ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM xbars WHERE date IS NOT NULL)
    WHERE rn = 1
), winners AS (
    SELECT p.symbol, p.date, p.run_date,
           (SELECT q.payload_id FROM per_run q
            WHERE q.symbol = p.symbol AND q.date = p.date AND q.run_date <= p.run_date
            ORDER BY q.fetched_at DESC, q.payload_id DESC LIMIT 1) AS winner
    FROM per_run p
), steps AS (
    SELECT *, lag(winner) OVER (PARTITION BY symbol, date ORDER BY run_date) AS prev_winner,
           row_number() OVER (PARTITION BY symbol, date ORDER BY run_date) AS k
    FROM winners
), runs AS (SELECT DISTINCT run_date FROM quote_docs),
firsts AS (SELECT symbol, date, min(run_date) AS first_run FROM per_run GROUP BY 1, 2)
SELECT r.run_date,
       (SELECT count(*) FROM firsts f WHERE f.first_run <= r.run_date) AS fact_rows,
       (SELECT count(*) FROM steps s WHERE s.run_date = r.run_date AND s.k = 1) AS inserted,
       (SELECT count(*) FROM steps s WHERE s.run_date = r.run_date AND s.k > 1
                                        AND s.winner <> s.prev_winner) AS updated
FROM runs r
