SELECT run_date,
       count(*) AS attempts,
       count(error) AS failed,
       count(DISTINCT upper(trim(symbol))) AS symbols,
       (SELECT count(*) FROM (
            SELECT upper(trim(l2.symbol)) AS s FROM fetch_log l2 WHERE l2.run_date = l.run_date
            GROUP BY 1 HAVING count(l2.payload_id) = 0)) AS unlanded,
       CAST(max(attempt_no) AS INTEGER) AS max_attempt_no
FROM fetch_log l
GROUP BY run_date
