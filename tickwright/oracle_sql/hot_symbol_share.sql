SELECT upper(trim(requested_symbol)) AS symbol, count(*) / (SELECT count(*) FROM quote_docs) AS share
FROM quote_docs GROUP BY 1
HAVING count(*) > 0.01 * (SELECT count(*) FROM quote_docs)
