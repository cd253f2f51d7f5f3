SELECT payload_id, count(*) AS copies FROM quote_docs GROUP BY payload_id HAVING count(*) > 1
