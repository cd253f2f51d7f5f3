WITH
-- @bars
SELECT payload_id, requested_symbol, meta_symbol,
       CASE WHEN upper(trim(meta_symbol)) = upper(trim(requested_symbol)) THEN 'case_or_space'
            ELSE 'different' END AS kind
FROM doc_fields
WHERE meta_symbol IS NOT NULL AND meta_symbol <> requested_symbol
