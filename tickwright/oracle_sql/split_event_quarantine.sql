SELECT event_id, upper(trim(symbol)) AS symbol,
       CASE WHEN NOT coalesce(regexp_full_match(substr(split_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                 OR try_strptime(substr(split_at, 1, 10), '%Y-%m-%d') IS NULL THEN 'no_date'
            WHEN split_ratio IS NULL THEN 'no_ratio'
            WHEN split_ratio <= 0 THEN 'bad_ratio' END AS reason
FROM split_events
WHERE reason IS NOT NULL
