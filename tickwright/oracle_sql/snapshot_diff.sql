WITH
-- @bars
, days AS (
    SELECT max(run_date) AS d2,
           (SELECT max(run_date) FROM quote_docs
            WHERE run_date < (SELECT max(run_date) FROM quote_docs)) AS d1
    FROM quote_docs
), old_fact AS (
    SELECT * FROM (SELECT x.*, row_number() OVER (PARTITION BY symbol, date
                                                  ORDER BY fetched_at DESC, payload_id DESC) AS rn
                   FROM xbars x, days WHERE x.date IS NOT NULL AND x.run_date <= days.d1)
    WHERE rn = 1
), new_fact AS (
    SELECT * FROM (SELECT x.*, row_number() OVER (PARTITION BY symbol, date
                                                  ORDER BY fetched_at DESC, payload_id DESC) AS rn
                   FROM xbars x, days WHERE x.date IS NOT NULL AND x.run_date <= days.d2)
    WHERE rn = 1
)
SELECT n.symbol, n.date,
       CASE WHEN o.symbol IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.close AS old_close, n.close AS new_close
FROM new_fact n LEFT JOIN old_fact o ON o.symbol = n.symbol AND o.date = n.date
WHERE o.symbol IS NULL
   OR n.open IS DISTINCT FROM o.open OR n.high IS DISTINCT FROM o.high
   OR n.low IS DISTINCT FROM o.low OR n.close IS DISTINCT FROM o.close
   OR n.volume IS DISTINCT FROM o.volume
